"""Column expressions that read HTML markup without building a DOM.

A page is tokenized by one Java regular expression that walks the markup from
left to right.  At each ``<`` it consumes a whole comment, a whole ``<script>``
or ``<style>`` element (their text is not markup), a declaration, or a whole
start/end tag with quote-aware attributes (so ``<img alt="<a href=/x>">`` is
one tag).  Only ``<a>`` and ``<base>`` start tags are captured; everything
else yields an empty capture that is filtered away.  All quantifiers are
possessive, so the scan is linear and never backtracks over a large page.

This matches what an HTML tokenizer such as Python's ``html.parser`` reports
for start tags: names are case-insensitive, values may be double-quoted,
single-quoted or bare, line breaks may separate attributes, unclosed elements
still count, and a start tag cut off by the end of the input is not a tag.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Attribute area of a start tag: plain characters, or '=' followed by a quoted
# or bare value (a quote only opens a value right after '='), or a stray quote.
_ATTRS = r"""(?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+|)|["'])*+"""

# Group 1: an <a> or <base> start tag.  Group 2: name of a raw-text element.
TAG_PATTERN = (
    r"(?is)"
    r"(<(?:a|base)(?=[\s/>])" + _ATTRS + r">)"
    r"|<!--.*?(?:--!?>|\z)"
    r"|<(script|style)(?=[\s/>])" + _ATTRS + r">.*?(?:</\2(?=[\s/>])[^>]*+>|\z)"
    r"|<[!?][^>]*+>"
    r"|</?[a-z][^\s/>]*+" + _ATTRS + r">"
)

# One attribute inside a tag: group 1 the name, group 2 the raw value.
ATTR_PATTERN = r"""([^\s/>"'=][^\s/>=]*+)(?:\s*+=+\s*+("[^"]*+"|'[^']*+'|[^\s>]*+))?"""

# Character references in attribute values: numeric ones, and all names of the
# HTML standard.  The old names that need no semicolon count without it only
# where no letter, digit or '=' follows.
_ENTITY_TOKEN = (r"(&#[0-9]++;?|&#[xX][0-9a-fA-F]++;?"
                 r"|&[a-zA-Z][a-zA-Z0-9]*+(?:;|(?!=))|[^&]++|&)")
_NAMED = json.dumps(html5)
# What the numbers 128 to 159 stand for: Windows-1252, where it has a character.
_C1 = "".join(bytes([c]).decode("cp1252", "ignore") or chr(c) for c in range(128, 160))


def tag_tokens(html: Column) -> Column:
    """Array of the page's <a> and <base> start tags, in document order."""
    return F.filter(F.regexp_extract_all(html, F.lit(TAG_PATTERN), 1),
                    lambda t: t != "")


def is_anchor_tag(tag: Column) -> Column:
    return F.lower(F.substring(tag, 1, 2)) == "<a"


def _unquote(raw: Column) -> Column:
    return F.regexp_replace(raw, r"""^"([^"]*)"$|^'([^']*)'$""", "$1$2")


def _code_point_to_string(cp: Column) -> Column:
    invalid = (cp == 0) | ((cp >= 0xD800) & (cp <= 0xDFFF)) | (cp > 0x10FFFF)
    safe = F.when(invalid, F.lit(0xFFFD)).otherwise(cp)
    return (F.when((cp >= 128) & (cp < 160), F.substring(F.lit(_C1), (cp - 127).cast("int"), F.lit(1)))
            .otherwise(F.decode(F.unhex(F.lpad(F.hex(safe), 8, "0")), "UTF-32")))


def unescape_entities(value: Column) -> Column:
    """Decode character references (&amp; &#39; &#x41; ...) in a string."""
    # Constant text, so the map is built once for a query and not for each row.
    named = F.from_json(F.lit(_NAMED), "map<string,string>")

    def piece(t: Column) -> Column:
        is_hex = t.startswith("&#x") | t.startswith("&#X")
        digits = F.regexp_replace(t, r"^&#[xX]?0*(?=[0-9a-fA-F])|;$", "")
        number = F.when(F.length(digits) > 7, F.lit(0x110000)).otherwise(
            F.when(is_hex, F.conv(digits, 16, 10)).otherwise(digits).cast("long"))
        return (F.when(t.startswith("&#"), _code_point_to_string(number))
                .when(F.length(t) > 2, F.coalesce(F.when(t.startswith("&"), F.try_element_at(named, F.substr(t, F.lit(2)))), t))
                .otherwise(t))

    tokens = F.regexp_extract_all(value, F.lit(_ENTITY_TOKEN), 1)
    return F.array_join(F.transform(tokens, piece), "")


def attribute_value(tag: Column, name: str) -> Column:
    """Decoded value of attribute ``name`` of a start tag; null when absent.

    The first occurrence wins when a tag repeats the attribute.  An attribute
    written without a value gives ''.
    """
    attrs = F.regexp_replace(tag, r"^<[A-Za-z]+|>$", "")
    names = F.transform(F.regexp_extract_all(attrs, F.lit(ATTR_PATTERN), 1),
                        lambda n: F.lower(n))
    values = F.regexp_extract_all(attrs, F.lit(ATTR_PATTERN), 2)
    idx = F.array_position(names, name).cast("int")
    # A leading null makes position 0 (absent) come out as null.
    raw = F.try_element_at(F.concat(F.array(F.lit(None).cast("string")), values), idx + 1)
    return unescape_entities(_unquote(raw))


def anchor_hrefs(tags: Column) -> Column:
    """Array of the href of every <a> tag of ``tag_tokens`` (null if none)."""
    return F.transform(F.filter(tags, is_anchor_tag),
                       lambda t: attribute_value(t, "href"))


def base_href(tags: Column) -> Column:
    """href of the first <base> tag of ``tag_tokens`` that has one, else null."""
    hrefs = F.transform(F.filter(tags, lambda t: ~is_anchor_tag(t)),
                        lambda t: attribute_value(t, "href"))
    return F.try_element_at(F.filter(hrefs, lambda h: h.isNotNull()), F.lit(1))
