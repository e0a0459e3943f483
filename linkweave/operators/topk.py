"""Exact top-k per group that stays balanced when one group is huge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    tie_key: str, rank_col: str = "rank",
                    salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, numbered 1..k.

    A plain window over the group would sort a hot group in one task.  Rows are
    first ranked within (group, hash(tie_key) mod ``salt_buckets``) and only
    each bucket's first k survive; the final window then sees at most
    k * ``salt_buckets`` rows per group.  The result is exact because every
    row of the true top k is in the top k of its own bucket.
    """
    salt = F.pmod(F.xxhash64(F.col(tie_key)), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    local = (salted.withColumn("_r", F.row_number().over(w1))
             .filter(F.col("_r") <= k).drop("_r", "_salt"))
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (local.withColumn(rank_col, F.row_number().over(w2))
            .filter(F.col(rank_col) <= k))
