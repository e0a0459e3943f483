"""Streaming jobs run over the crawl tables as file streams.

Each job processes the files available now and stops (``availableNow``), with
its checkpoint and result under ``root`` (a new folder below the checkpoint
folder when not given); started with ``available_now=False`` the same job
keeps running and picks up new files as they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkweave.session import scratch_path
from linkweave.sources.tables import stream_source_path
from linkweave.streaming import jobs as J


#: Input of one micro-batch, at least one file.
BATCH_BYTES = 16 << 30


def _run(spark: SparkSession, source: str, schema, root: str, transform, bytes_per_batch: int,
         value: str = "count", stateful=None) -> DataFrame:
    query = J.run_stream(spark, source, schema, f"{root}/result", f"{root}/checkpoint", transform,
                         bytes_per_batch=bytes_per_batch, value=value, stateful=stateful)
    query.awaitTermination()
    return J.read_result(spark, f"{root}/result", value)


def stream_link_counts(spark: SparkSession, folder: str, root: str | None = None,
                       bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Running link counts over fetch results as they arrive."""
    return _run(spark, stream_source_path(folder, "fetch_log"), J.FETCH_LOG_SCHEMA,
                root or scratch_path(spark, "stream-link-counts"),
                J.link_counts_of_fetches, bytes_per_batch)


def stream_fetch_status_windows(spark: SparkSession, folder: str,
                                root: str | None = None,
                                bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Fetch outcomes per UTC hour as the fetch log streams in."""
    return _run(spark, stream_source_path(folder, "fetch_log"), J.FETCH_LOG_SCHEMA,
                root or scratch_path(spark, "stream-status"),
                J.status_windows, bytes_per_batch, value="n")


def stream_link_file_ingest(spark: SparkSession, folder: str,
                            root: str | None = None,
                            bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Link counts over link-file lines as new files land."""
    return _run(spark, stream_source_path(folder, "link_lines"), J.LINK_LINES_SCHEMA,
                root or scratch_path(spark, "stream-lines"),
                J.line_counts, bytes_per_batch)


def stream_counts_upsert(spark: SparkSession, folder: str, root: str | None = None,
                         bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Cumulative per-link counts as runs' saved counts arrive, each saved row
    applied once."""
    return _run(spark, stream_source_path(folder, "saved_counts"), J.SAVED_COUNTS_SCHEMA,
                root or scratch_path(spark, "stream-upsert"),
                J.saved_counts_increment, bytes_per_batch,
                stateful=J.distinct_saved_rows)
