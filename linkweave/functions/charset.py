"""Charset choice and decoding of raw response bodies.

The choice is made with JVM expressions: a UTF-8 byte-order mark, else the
``charset`` parameter of the Content-Type header, else the first charset
declared by a ``<meta>`` tag, else utf-8.  A declared name counts only when it
names a known text encoding.

Decoding stays in the JVM for UTF-8 (``make_valid_utf8``: every maximal
ill-formed subsequence becomes one U+FFFD) and ISO-8859-1.  Bodies in any
other charset are decoded by a vectorised pandas UDF with Python's codecs and
the same replacement rule; only those bodies are sent to Python, the others
travel to the UDF as nulls.
"""

from __future__ import annotations

import codecs
import encodings
import encodings.aliases
import pkgutil

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UTF8_BOM = bytes.fromhex("efbbbf")


def _normalize(name: str) -> str:
    """Codec-registry spelling of a charset label: lower case, runs of other
    characters than letters, digits and '.' collapsed to one '_'."""
    out, gap = [], False
    for ch in name.lower():
        if ch.isascii() and (ch.isalnum() or ch == "."):
            if gap and out:
                out.append("_")
            out.append(ch)
            gap = False
        else:
            gap = True
    return "".join(out)


def _decodes_anything(name: str) -> bool:
    """Whether a codec replaces what it can't decode, whatever the bytes are."""
    if _normalize(name) in ("unicode_escape", "raw_unicode_escape"):
        return False
    every = bytes(range(256))
    try:
        for raw in (every, every[::-1], b"a.b..c", b"\\x\\u12", b"xn--\xff.", b"a" * 100, b"-\xe4-+/"):
            codecs.decode(raw, name, "replace")
    except Exception:
        return False
    return True


def _known_text_encodings() -> frozenset[str]:
    """Normalised labels of every text encoding in Python's codec registry."""
    candidates = set(encodings.aliases.aliases) | set(encodings.aliases.aliases.values())
    candidates |= {m.name for m in pkgutil.iter_modules(encodings.__path__)}
    known = set()
    for name in candidates:
        try:
            info = codecs.lookup(name)
        except LookupError:
            continue
        if getattr(info, "_is_text_encoding", True) and _decodes_anything(name):
            known.add(_normalize(name))
    return frozenset(known)


KNOWN_CHARSETS = _known_text_encodings()
UTF8_NAMES = frozenset(n for n in KNOWN_CHARSETS if codecs.lookup(n).name == "utf-8")
LATIN1_NAMES = frozenset(n for n in KNOWN_CHARSETS if codecs.lookup(n).name == "iso8859-1")

_HEADER_CHARSET = r"""(?i)(?:^|;)\s*charset\s*=\s*["']?\s*([^"';\s]+)"""
# <meta charset=...>, or charset= in the content of a tag with http-equiv.
_META_CHARSET = (r"""(?is)<meta(?=[\s/])(?:[^>]*?\s|(?=[^>]*\shttp-equiv\s*=)[^>]*?[\s;"'])"""
                 r"""charset\s*=\s*["']?\s*([^"'\s;/>]+)""")


def normalized_label(name: Column) -> Column:
    """Spark version of ``_normalize``."""
    collapsed = F.regexp_replace(F.lower(name), r"[^a-z0-9.]+", "_")
    return F.regexp_replace(collapsed, r"^_+|_+$", "")


def _sql_in(column_name: str, names: frozenset[str]) -> Column:
    """``column_name IN (...)`` parsed once from SQL text: one call instead of
    a literal object per name."""
    listed = ", ".join("'" + n.replace("'", "''") + "'" for n in sorted(names))
    return F.expr(f"`{column_name}` IN ({listed})")


def with_charset(df: DataFrame, body: str = "body",
                 content_type: str = "content_type") -> DataFrame:
    """Add ``charset``, ``charset_source`` ('bom', 'header', 'meta' or
    'default'), ``_has_bom`` and ``_label`` (the normalised charset name).

    The header and meta candidates are separate columns so each regular
    expression runs once per body, however often the choice refers to them.
    """
    header_value = F.coalesce(F.col(content_type), F.lit(""))
    staged = df.withColumns({
        "_has_bom": F.substring(F.col(body), 1, 3) == F.lit(UTF8_BOM),
        "_header_cs": F.lower(F.regexp_extract(header_value, _HEADER_CHARSET, 1)),
        "_meta_all": F.regexp_extract_all(F.lower(F.decode(F.col(body), "ISO-8859-1")), F.lit(_META_CHARSET), 1)})
    # Of several declarations the first known one counts.
    staged = staged.withColumn("_meta_cs", F.expr(
        "coalesce(try_element_at(filter(_meta_all, x -> trim('_', regexp_replace(x, '[^a-z0-9.]+', '_')) IN ("
        + ", ".join(f"'{n}'" for n in sorted(KNOWN_CHARSETS)) + ")), 1), '')")).drop("_meta_all")
    staged = staged.withColumns({"_header_label": normalized_label(F.col("_header_cs")),
                                 "_meta_label": normalized_label(F.col("_meta_cs"))})
    header, meta = F.col("_header_cs"), F.col("_meta_cs")
    header_ok = (header != "") & _sql_in("_header_label", KNOWN_CHARSETS)
    meta_ok = (meta != "") & _sql_in("_meta_label", KNOWN_CHARSETS)
    bom = F.col("_has_bom")
    return (staged
            .withColumn("charset", F.when(bom, F.lit("utf-8")).when(header_ok, header)
                        .when(meta_ok, meta).otherwise(F.lit("utf-8")))
            .withColumn("charset_source", F.when(bom, F.lit("bom"))
                        .when(header_ok, F.lit("header")).when(meta_ok, F.lit("meta"))
                        .otherwise(F.lit("default")))
            .withColumn("_label", normalized_label(F.col("charset")))
            .drop("_header_cs", "_meta_cs", "_header_label", "_meta_label"))


@F.pandas_udf(T.StringType())
def _decode_in_python(body: pd.Series, charset: pd.Series) -> pd.Series:
    out = []
    for raw, name in zip(body, charset):
        if raw is None or name is None:
            out.append(None)
        else:
            out.append(codecs.decode(bytes(raw), name, "replace"))
    return pd.Series(out, dtype=object)


def decode_body(body: Column, charset: Column, has_bom: Column) -> Column:
    """Text of ``body`` in ``charset`` (BOM removed when ``has_bom``).

    Expects the ``_label`` column (normalised charset) that ``with_charset``
    adds.
    """
    payload = F.when(has_bom, F.substr(body, F.lit(4))).otherwise(body)
    is_utf8 = _sql_in("_label", UTF8_NAMES)
    is_latin1 = _sql_in("_label", LATIN1_NAMES)
    in_python = F.when(~is_utf8 & ~is_latin1, payload)
    python_text = _decode_in_python(in_python, F.when(~is_utf8 & ~is_latin1, charset))
    return (F.when(payload.isNull(), F.lit(None).cast("string"))
            .when(is_utf8, F.make_valid_utf8(payload))
            .when(is_latin1, F.decode(payload, "ISO-8859-1"))
            .otherwise(python_text))
