"""Checks and merges between saved Parquet counts and the SQL counts table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.sinks.jdbc import rejection_reason


def oversized_link_quarantine(saved: DataFrame) -> DataFrame:
    """Saved rows the SQL table cannot hold, with the first failing check."""
    return (saved.withColumn("reason", rejection_reason())
            .filter(F.col("reason").isNotNull())
            .select("run_id", "link", "count", "reason",
                    F.char_length("link").cast("int").alias("link_length")))


def sql_duplicate_loads(table: DataFrame) -> DataFrame:
    """Distinct (link, count) rows present two or more times (nulls group)."""
    return (table.groupBy("link", "count").agg(F.count(F.lit(1)).alias("n_copies"))
            .filter(F.col("n_copies") >= 2))


def reconcile(parquet_side: DataFrame, sql_side: DataFrame) -> DataFrame:
    """Rows whose number of copies differs between the two sides.

    Both sides are tagged and unioned, then counted in one aggregate keyed by
    (link, count); nulls group with nulls.  No join, so no null-key handling
    and no skew from a popular row.
    """
    both = (parquet_side.select("link", F.col("count").cast("long").alias("count"),
                                F.lit(1).alias("p"), F.lit(0).alias("s"))
            .unionByName(sql_side.select("link", F.col("count").cast("long").alias("count"),
                                         F.lit(0).alias("p"), F.lit(1).alias("s"))))
    counted = both.groupBy("link", "count").agg(F.sum("p").cast("long").alias("n_parquet"),
                                                F.sum("s").cast("long").alias("n_sql"))
    return (counted.filter(F.col("n_parquet") != F.col("n_sql"))
            .withColumn("side", F.when(F.col("n_parquet") > F.col("n_sql"), "parquet")
                        .otherwise("sql")))


def run_counts(saved: DataFrame, run_id: str) -> DataFrame:
    """Count per link of one run; a run saved twice counts once (distinct
    (run_id, link, count) rows are summed)."""
    return (saved.filter(F.col("run_id") == run_id)
            .select("link", "count").distinct()
            .groupBy("link").agg(F.sum("count").cast("long").alias("count")))


def counts_delta(saved: DataFrame, run_1: str, run_2: str) -> DataFrame:
    """Per link of either run: count in each run (0 if absent) and the change.

    One aggregate over both runs, pivoting by run, instead of a full outer
    join.
    """
    rows = (saved.filter(F.col("run_id").isin(run_1, run_2))
            .select("run_id", "link", "count").distinct())
    per_link = rows.groupBy("link").agg(
        F.sum(F.when(F.col("run_id") == run_1, F.col("count")).otherwise(0)).cast("long")
        .alias("count_1"),
        F.sum(F.when(F.col("run_id") == run_2, F.col("count")).otherwise(0)).cast("long")
        .alias("count_2"))
    return per_link.withColumn("delta", F.col("count_2") - F.col("count_1"))


def cumulative_from_table(table: DataFrame) -> DataFrame:
    """Per non-null link of the SQL table: sum of its non-null counts (0 if
    none)."""
    return (table.filter(F.col("link").isNotNull()).groupBy("link")
            .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("count")))


def merge_counts(cumulative: DataFrame, increment: DataFrame) -> DataFrame:
    """Upsert: links in both get the sum, new links are inserted, others stay.

    A union and one aggregate keyed by link; both inputs have one row per link.
    """
    return (cumulative.select("link", F.col("count").cast("long"))
            .unionByName(increment.select("link", F.col("count").cast("long")))
            .groupBy("link").agg(F.sum("count").cast("long").alias("count")))
