"""Resolution of hrefs to links: standard (RFC 3986) and prefix mode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkweave.functions import urls as U
from linkweave.functions.memo import by_names


def fence(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pass ``columns`` through a one-row generator (``inline``).

    Filters on a column cannot move below the generator that produces it, so
    a later filter on, say, ``link != ''`` stays above this point instead of
    being pushed down through the staged projections, where substituting
    each stage's definition would copy the whole resolution expression into
    the filter many times over.  The generator emits exactly one row per row.
    """
    others = [c for c in df.columns if c not in columns]
    packed = F.array(F.struct(*[F.col(c).alias(c) for c in columns]))
    return df.select(*others, F.inline(packed)).select(*df.columns)


@by_names
def _target_of(base_parts: str, ref_parts: str) -> Column:
    t = U.target_parts(U.parts_of_split(F.col(base_parts)), U.parts_of_split(F.col(ref_parts)))
    return F.when(F.col(ref_parts).isNotNull(), F.struct(*[v.alias(k) for k, v in t.items()]))


@by_names
def _recomposed_of(target: str) -> Column:
    names = ["scheme", "has_authority", "authority", "path", "has_query", "query",
             "has_fragment", "fragment"]
    return U.recompose_target({k: F.col(target).getField(k) for k in names})


@by_names
def _link_of(href: str, base: str, base_parts: str, resolved: str) -> Column:
    base_scheme = U.parts_of_split(F.col(base_parts))["scheme"]
    return F.when(F.col(href).isNotNull(),
                  F.coalesce(U.kept_or_empty(F.col(resolved), base_scheme), F.lit("")))


def with_reference_resolved(df: DataFrame, base: str, ref: str, out: str,
                            base_parts: str | None = None) -> DataFrame:
    """Add ``out``: column ``ref`` (trimmed) resolved against column ``base``
    (RFC 3986 5.2).

    Staged projections keep each regular expression to one evaluation per
    row: the reference is split once, the target parts are built once (behind
    a CASE, so Catalyst does not inline them into every use) and only then are
    dot segments removed and the URI recomposed.  ``base_parts`` names a column
    that already holds ``uri_split(base)``, e.g. computed once per page.
    """
    if base_parts is None:
        base_parts = "_base_split"
        df = df.withColumn(base_parts, U.uri_split_of(base))
    df = df.withColumn("_ref_parts", U.trimmed_split_of(ref))
    df = df.withColumn("_target", _target_of(base_parts, "_ref_parts"))
    return (df.withColumn(out, _recomposed_of("_target"))
            .drop("_ref_parts", "_target", "_base_split"))


def resolve_links_standard(anchors: DataFrame, base: str = "base_url",
                           href: str = "href", out: str = "link") -> DataFrame:
    """Add ``out``: ``href`` resolved against ``base`` by RFC 3986.

    The href loses surrounding spaces, tabs and line breaks first.  Links
    whose scheme is not http, https, ftp, file, jar or mailto, or whose base is
    not absolute, are ''.  Case, percent-escapes and non-ASCII characters are
    kept; nothing is canonicalised.  A ``_base_parts`` column left by
    ``extract_anchors`` supplies the base split once per page.
    """
    df = anchors
    if not ("_base_parts" in df.columns and base == "base_url"):
        df = df.withColumn("_base_parts", U.uri_split_of(base))
    df = with_reference_resolved(df, base, href, "_resolved", base_parts="_base_parts")
    link = _link_of(href, base, "_base_parts", "_resolved")
    return fence(df.withColumn(out, link).drop("_base_parts", "_resolved"), [out])


def resolve_links_prefix(anchors: DataFrame, url: str = "url",
                         href: str = "href", out: str = "link") -> DataFrame:
    """Add ``out``: ``href`` made absolute by its first character only.

    '/' appends the href to the page URL with every occurrence of its path
    deleted, '#' appends it to the whole page URL, anything else is kept.  This
    is the rule older link files were made with, broken links included.
    """
    return anchors.withColumn(out, U.resolve_prefix(F.col(url), F.col(href)))
