"""Writers of link counts as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_counts_parquet(counts: DataFrame, path: str, mode: str = "error") -> None:
    """Save counts as Parquet.  ``error`` fails when ``path`` exists and leaves
    it unchanged; ``append`` adds files next to the existing ones."""
    if mode not in ("error", "append"):
        raise ValueError(f"mode must be error or append: {mode}")
    counts.write.mode("errorifexists" if mode == "error" else "append").parquet(path)
