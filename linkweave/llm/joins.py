"""Joins of whole texts with narrow tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to so many entries (under 100 MB) the narrow side is broadcast.
BROADCAST_ENTRIES = 1_000_000


def join_texts(texts: DataFrame, narrow: DataFrame, on: str, how: str = "inner", entries: int | None = None) -> DataFrame:
    """Join ``texts`` with a table of keys and small values, unique in ``on``.

    A plain join of two large tables sorts both, and sorting whole texts takes
    much memory.  Here they are neither moved nor sorted while the narrow side
    is small; beyond that they are dealt out by key and looked up in its part
    of that side.  ``entries`` is the number of small values, by default the
    rows of ``narrow``, which should be a stored table.
    """
    entries = narrow.count() if entries is None else entries
    return texts.join(F.broadcast(narrow) if entries <= BROADCAST_ENTRIES else narrow.hint("shuffle_hash"), on, how)
