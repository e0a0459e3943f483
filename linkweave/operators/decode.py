"""Decoding of raw response bodies into page text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.functions import charset as C
from linkweave.session import ship_package


def decode_pages(fetched: DataFrame, body: str = "body",
                 content_type: str = "content_type",
                 keep_body: bool = False) -> DataFrame:
    """Rows with a non-null body, with ``charset``, ``charset_source`` and
    ``html`` added.

    The charset is the first of: a UTF-8 byte-order mark (removed from the
    text), the header's charset parameter, the first <meta> declaration,
    utf-8; unknown names count as absent.  Ill-formed bytes become U+FFFD, one
    per maximal ill-formed subsequence.
    """
    ship_package(fetched.sparkSession)
    chosen = C.with_charset(fetched.filter(F.col(body).isNotNull()), body, content_type)
    return chosen.select(
        *[c for c in fetched.columns if c != body or keep_body],
        "charset", "charset_source",
        C.decode_body(F.col(body), F.col("charset"), F.col("_has_bom")).alias("html"))
