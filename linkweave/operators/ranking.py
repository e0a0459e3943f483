"""Positions in a total order over a table of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkweave.session import Workspace


def with_rank(df: DataFrame, order: list[Column], out: str = "rank") -> DataFrame:
    """Add ``out``: each row's position from 1, without gaps, in ``order``.

    The rows are sorted in ranges and saved with their place in the range; the
    sizes of the ranges before it complete the position.  No task sees more than
    its range, and the only window runs on one row per range.
    """
    place = F.monotonically_increasing_id()  # range number in the upper bits, place in the lower 33
    placed = Workspace(df.sparkSession, "ranking").save(df.orderBy(*order).withColumn("_place", place), "sorted")
    part = F.shiftright("_place", 33).alias("_part")
    sizes = placed.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    # One row per range of the sort, so every task gets them all.
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .select((F.col("_start") + within + 1).alias(out), *df.columns))
