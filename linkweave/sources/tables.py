"""Reading the crawl tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("pages", "fetch_log", "crawl_seeds", "link_lines", "saved_counts",
          "counted_links", "task_runs")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``{folder}/{name}.parquet`` (file or folder)."""
    return spark.read.parquet(table_path(folder, name))


def stream_source_path(folder: str, name: str) -> str:
    """Path pattern for reading table ``name`` as a file stream.

    A stream source must be a folder or a glob; the pattern below matches the
    table whether it is stored as one file or as a folder of files.
    """
    path = table_path(folder, name)
    return f"{path[:-1]}[{path[-1]}]"
