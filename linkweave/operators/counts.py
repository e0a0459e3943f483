"""Counting links and the small relational operators around saved counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNTS_SCHEMA = T.StructType([T.StructField("link", T.StringType()),
                              T.StructField("count", T.LongType())])


def count_links(links: DataFrame, col: str = "link") -> DataFrame:
    """Occurrences per distinct link (not pages): link, count.

    One hash aggregate with map-side partial counts, so a link that is a
    third of all rows still leaves each task as a single partial row.
    """
    return (links.groupBy(F.col(col).alias("link"))
            .agg(F.count(F.lit(1)).alias("count")))


def count_rows(df: DataFrame) -> DataFrame:
    """One row: n_rows, every row counted (repeats and nulls included)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def cast_counts(df: DataFrame, count_type: str = "int") -> DataFrame:
    """link string, count in ``count_type``.

    Casting runs under ANSI rules, so a count that does not fit makes the job
    fail instead of wrapping or clipping.
    """
    if count_type not in ("int", "bigint"):
        raise ValueError(f"count_type must be int or bigint: {count_type}")
    checked = F.col("count").cast("long")
    if count_type == "int":
        too_big = (checked > 2147483647) | (checked < -2147483648)
        checked = F.when(too_big, F.raise_error(F.concat(
            F.lit("count does not fit a 32-bit integer: "), checked.cast("string"))).cast("long")
        ).otherwise(checked)
    return df.select(F.col("link").cast("string").alias("link"),
                     checked.cast(count_type).alias("count"))


def top_links(counts: DataFrame, k: int | None = 10) -> DataFrame:
    """Rows by count descending, then link ascending; nulls last; rank 1..k.

    With ``k`` the plan is a TakeOrderedAndProject: each task keeps its own k
    best rows and only those reach the final merge.
    """
    order = [F.col("count").desc_nulls_last(), F.col("link").asc_nulls_last()]
    ranked = counts.orderBy(*order)
    if k is None:
        return ranked
    top = ranked.limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "link", "count")


def preview_counts(counts: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows, as a look at the data before saving."""
    return counts.limit(n)


def union_links(spark: SparkSession, dfs: list[DataFrame], col: str = "link") -> DataFrame:
    """UNION ALL of link columns from several sources; nothing merged."""
    empty = spark.createDataFrame([], T.StructType([T.StructField(col, T.StringType())]))
    parts = [d.select(F.col(col).cast("string").alias(col)) for d in dfs]
    return reduce(lambda a, b: a.unionByName(b), parts, empty)


def diff_counts(expected: DataFrame, actual: DataFrame, distinct: bool = True) -> DataFrame:
    """Expected rows missing from actual: EXCEPT (set) or EXCEPT ALL (multiset).

    Both compare all columns, nulls equal to nulls.
    """
    cols = expected.columns
    actual = actual.select(*[F.col(c).cast(expected.schema[c].dataType) for c in cols])
    return expected.subtract(actual) if distinct else expected.exceptAll(actual)


def link_count_histogram(counts: DataFrame) -> DataFrame:
    """How many links have each count value."""
    return counts.groupBy("count").agg(F.count(F.lit(1)).alias("n_links"))
