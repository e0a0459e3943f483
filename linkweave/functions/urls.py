"""Column expressions over URL strings.

Everything here is a built-in Spark expression (regular expressions, string
functions and array higher-order functions), so it runs inside the JVM and
whole-stage code generation, row by row, with no Python round trip.

URLs are split with the regular expression of RFC 3986 appendix B, with the
scheme restricted to its ABNF (a letter, then letters, digits, '+', '-' or '.').
``parse_url`` is not used: it rejects spaces and other characters that real
hrefs contain.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkweave.functions.memo import by_names

# RFC 3986 appendix B, with the scheme restricted to its ABNF.
# Groups: 2 scheme, 3 '//'+authority, 4 authority, 5 path, 6 '?'+query,
# 7 query, 8 '#'+fragment, 9 fragment.
URI_PATTERN = (r"(?s)^(([a-zA-Z][a-zA-Z0-9+.\-]*):)?(//([^/?#]*))?([^?#]*)"
               r"(\?([^#]*))?(#(.*))?$")

# Schemes a standard-mode link may keep; any other scheme gives ''.
KEPT_SCHEMES = ["http", "https", "ftp", "file", "jar", "mailto"]

KEPT_SCHEME_PREFIX = "^(?i:" + "|".join(KEPT_SCHEMES) + "):"

# Characters stripped from both ends of an href before resolution.
HREF_TRIM = " \t\n\r\f"

SCHEME_PREFIX = r"^[a-zA-Z][a-zA-Z0-9+.\-]*:"


_SEP = "\u0000"
_PART_NAMES = ["has_scheme", "scheme", "has_authority", "authority", "path",
               "has_query", "query", "has_fragment", "fragment"]


def uri_split(col: Column) -> Column:
    """The nine RFC 3986 groups of a URI reference as one array<string>.

    One regular-expression pass joins the groups with NUL and ``split`` cuts
    them apart; a value that itself holds NUL takes the slower group-by-group
    path.  The CASE keeps Catalyst from inlining the array into every use, so
    the regex runs once per value.
    """
    joined = F.regexp_replace(col, URI_PATTERN, _SEP.join(f"${i}" for i in range(1, 10)))
    slow = F.array(*[F.regexp_extract(col, URI_PATTERN, i) for i in range(1, 10)])
    return F.when(F.instr(col, _SEP) > 0, slow).otherwise(F.split(joined, _SEP))


@by_names
def uri_split_of(name: str) -> Column:
    """``uri_split`` of column ``name``, built once per application."""
    return uri_split(F.col(name))


@by_names
def trimmed_split_of(name: str) -> Column:
    """``uri_split`` of column ``name`` after ``trim_href``."""
    return uri_split(trim_href(F.col(name)))


def parts_of_split(arr: Column) -> dict[str, Column]:
    """``uri_parts`` view of a ``uri_split`` array column."""
    items = {name: arr.getItem(i) for i, name in enumerate(_PART_NAMES)}
    for flag in ("has_scheme", "has_authority", "has_query", "has_fragment"):
        items[flag] = items[flag] != ""
    return items


def uri_parts(col: Column) -> dict[str, Column]:
    """Components of a URI reference; ``has_*`` tell a defined empty part."""
    return parts_of_split(uri_split(col))


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 section 5.2.4; a final '.' or '..' leaves a trailing slash.

    Paths without a dot segment are returned as they are, so the array work
    only runs for the few paths that need it.
    """
    rooted = path.startswith("/")
    body = F.when(rooted, F.substr(path, F.lit(2))).otherwise(path)
    segments = F.split(body, "/")

    def step(acc: Column, seg: Column) -> Column:
        return (F.when(seg == ".", acc)
                .when(seg == "..", F.when(F.size(acc) == 0, acc)
                      .otherwise(F.slice(acc, 1, F.size(acc) - 1)))
                .otherwise(F.concat(acc, F.array(seg))))

    kept = F.aggregate(segments, F.array().cast("array<string>"), step)
    last = F.element_at(segments, -1)
    trailing = ((last == ".") | (last == "..")) & (F.size(kept) > 0)
    rebuilt = F.concat(F.when(rooted, F.lit("/")).otherwise(F.lit("")),
                       F.array_join(kept, "/"),
                       F.when(trailing, F.lit("/")).otherwise(F.lit("")))
    return F.when(path.rlike(r"(^|/)\.\.?(/|$)"), rebuilt).otherwise(path)


def _merge(base: dict[str, Column], ref_path: Column) -> Column:
    """RFC 3986 section 5.2.3."""
    base_dir = F.regexp_extract(base["path"], r"(?s)^(.*/)", 1)
    return (F.when(base["has_authority"] & (base["path"] == ""),
                   F.concat(F.lit("/"), ref_path))
            .otherwise(F.concat(base_dir, ref_path)))


def _recompose(scheme: Column, has_auth: Column, auth: Column, path: Column,
               has_query: Column, query: Column, has_frag: Column,
               frag: Column) -> Column:
    """RFC 3986 section 5.3."""
    empty = F.lit("")
    return F.concat(
        F.when(scheme != "", F.concat(scheme, F.lit(":"))).otherwise(empty),
        F.when(has_auth, F.concat(F.lit("//"), auth)).otherwise(empty),
        path,
        F.when(has_query, F.concat(F.lit("?"), query)).otherwise(empty),
        F.when(has_frag, F.concat(F.lit("#"), frag)).otherwise(empty),
    )


def target_parts(b: dict[str, Column], r: dict[str, Column]) -> dict[str, Column]:
    """Components of the resolved URI (RFC 3986 section 5.2.2, strict), with
    the path still holding dot segments."""
    ref_rooted = r["path"].startswith("/")
    empty_path = r["path"] == ""
    from_ref = r["has_scheme"] | r["has_authority"]
    path = (F.when(from_ref | ref_rooted, r["path"])
            .when(empty_path, b["path"])
            .otherwise(_merge(b, r["path"])))
    use_ref_query = from_ref | ~empty_path | r["has_query"]
    return {
        "scheme": F.when(r["has_scheme"], r["scheme"]).otherwise(b["scheme"]),
        "has_authority": F.when(from_ref, r["has_authority"]).otherwise(b["has_authority"]),
        "authority": F.when(from_ref, r["authority"]).otherwise(b["authority"]),
        "path": path,
        "has_query": F.when(use_ref_query, r["has_query"]).otherwise(b["has_query"]),
        "query": F.when(use_ref_query, r["query"]).otherwise(b["query"]),
        "has_fragment": r["has_fragment"],
        "fragment": r["fragment"],
    }


def recompose_target(t: dict[str, Column]) -> Column:
    """The resolved URI string from ``target_parts`` (dot segments removed)."""
    return _recompose(t["scheme"], t["has_authority"], t["authority"],
                      remove_dot_segments(t["path"]), t["has_query"], t["query"],
                      t["has_fragment"], t["fragment"])


def kept_or_empty(resolved: Column, base_scheme: Column) -> Column:
    """``resolved`` when the base is absolute and the scheme is kept, else ''."""
    ok = ((F.coalesce(base_scheme, F.lit("")) != "")
          & F.coalesce(resolved.rlike(KEPT_SCHEME_PREFIX), F.lit(False)))
    return F.when(ok, resolved).otherwise(F.lit(""))


def resolve_reference(base: Column, ref: Column,
                      base_parts: dict[str, Column] | None = None) -> Column:
    """Resolve ``ref`` against ``base`` by RFC 3986 section 5.2.2 (strict).

    No filtering or normalisation beyond dot-segment removal.  ``base_parts``
    may carry the base's components already split.  For large tables prefer
    the staged form in ``linkweave.operators.resolve``.
    """
    b = base_parts if base_parts is not None else uri_parts(base)
    return recompose_target(target_parts(b, uri_parts(ref)))


def trim_href(href: Column) -> Column:
    """Drop leading and trailing spaces, tabs and line breaks."""
    return F.trim(href, F.lit(HREF_TRIM))


def scheme_of(col: Column) -> Column:
    """Lower-cased scheme of an absolute URL, or null."""
    s = F.regexp_extract(col, r"^([a-zA-Z][a-zA-Z0-9+.\-]*):", 1)
    return F.when(s != "", F.lower(s))


def resolve_standard(base: Column, href: Column,
                     base_parts: dict[str, Column] | None = None) -> Column:
    """Standard-mode link of ``href`` on a page whose base URL is ``base``.

    The href is trimmed, resolved by RFC 3986 and kept only when the result has
    one of ``KEPT_SCHEMES``; otherwise, or when the base is not absolute, the
    link is ''.
    """
    b = base_parts if base_parts is not None else uri_parts(base)
    resolved = resolve_reference(base, trim_href(href), b)
    return F.when(href.isNull() | base.isNull(), F.lit(None).cast("string")) \
        .otherwise(kept_or_empty(resolved, b["scheme"]))


def url_path(url: Column) -> Column:
    """Path of a URL as the prefix rule sees it: after scheme://authority, up to
    '?' or '#', without ';params' of its last segment."""
    path = F.regexp_extract(
        url, r"(?s)^(?:[a-zA-Z][a-zA-Z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)", 1)
    return F.regexp_replace(path, r";[^/]*$", "")


def resolve_prefix(url: Column, href: Column) -> Column:
    """Prefix mode: the rule older link files were made with, by the first
    character of ``href``.

    '/': the page URL with every occurrence of its path deleted, then the href.
    '#': the page URL, then the href.  Anything else is kept unchanged.
    """
    stripped = F.replace(url, url_path(url), F.lit(""))
    return (F.when(href.startswith("/"), F.concat(stripped, href))
            .when(href.startswith("#"), F.concat(url, href))
            .otherwise(href))


def host_of(col: Column) -> Column:
    """Host of an absolute http(s) URL: authority without user info and port,
    lower-cased.  Null for any other value."""
    authority = F.regexp_extract(col, r"(?s)^[hH][tT][tT][pP][sS]?://([^/?#]*)", 1)
    no_user = F.regexp_replace(authority, r"^.*@", "")
    host = F.when(no_user.startswith("["),
                  F.regexp_extract(no_user, r"^(\[[^\]]*\])", 1)) \
        .otherwise(F.regexp_replace(no_user, r":[^:]*$", ""))
    is_http = col.rlike(r"(?s)^[hH][tT][tT][pP][sS]?://")
    return F.when(is_http & (host != ""), F.lower(host))


def strip_fragment(col: Column) -> Column:
    """The URL without any '#' fragment."""
    return F.regexp_replace(col, r"(?s)#.*$", "")


def page_key_dash(url: Column) -> Column:
    """Link file name of a page, dash style: '/' becomes '-', ':' is deleted."""
    return F.translate(url, "/:", "-")


def page_key_underscore(url: Column) -> Column:
    """Link file name of a page, underscore style: '/', ':', '.' become '_'."""
    return F.translate(url, "/:.", "___")


def has_scheme(col: Column) -> Column:
    return col.rlike(SCHEME_PREFIX)
