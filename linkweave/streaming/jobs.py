"""Streaming link counts, fetch outcome windows and cumulative upserts.

All jobs read Parquet files as they land (``readStream``), with progress in a
checkpoint under the shared checkpoint folder, and write through
``foreachBatch`` into a table that gives one row per key:

* each micro-batch writes only its own sums, in a folder named for the batch;
  late rows simply land in a later batch, so no watermark is needed and no row
  is dropped for lateness;
* every eighth batch merges the last eight folders into one, every 64th the
  last eight of those, and so on: a row is rewritten a few times however many
  batches follow, and a reader adds up few folders;
* a batch replayed after a failure finds its folder complete and changes
  nothing; a merge that stopped half way only leaves more folders to read;
* a restart resumes from the checkpoint's last committed offset.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkweave.operators.counts import count_links
from linkweave.operators.edges import fetch_anchors, links_of_anchors, usable_fetches

FETCH_LOG_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("run_id", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("final_url", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("content_type", T.StringType()), T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
])
LINK_LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])
SAVED_COUNTS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("link", T.StringType()),
    T.StructField("count", T.LongType()),
])


#: How many folders of a result table are merged into one.
MERGED_TOGETHER = 8


def _folders(spark: SparkSession, output: str) -> dict[tuple[int, int], str]:
    """The complete folders of a result table by their first and last batch."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{output}/*-*-*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    folders = [status.getPath().getParent().toString() for status in found]
    return {tuple(map(int, folder.rsplit("/", 1)[1].split("-")[:2])): folder for folder in folders}


def _covering(folders: dict[tuple[int, int], str], first: int = 0, last: int | None = None) -> list[str]:
    """The fewest folders that hold each batch from ``first`` to ``last`` once."""
    chosen = []
    for begin, end in sorted(folders, key=lambda x: (x[0], -x[1])):
        if begin >= first and (last is None or end <= last):
            chosen.append(folders[begin, end])
            first = end + 1
    return chosen


def _merge(parts: DataFrame, value: str) -> DataFrame:
    return parts.groupBy(*[c for c in parts.columns if c != value]).agg(F.sum(value).cast("long").alias(value))


def _batch_writer(output: str, transform: Callable[[DataFrame], DataFrame], value: str):
    made: set[str] = set()
    replaced: list[str] = []

    def save(rows: DataFrame, first: int, last: int) -> None:
        target = f"{output}/{first}-{last}-{uuid.uuid4().hex[:12]}"
        rows.write.mode("errorifexists").parquet(target)
        made.add(target.rsplit("/", 1)[1])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not any(first <= batch_id <= last for first, last in _folders(spark, output)):
            save(transform(batch), batch_id, batch_id)
        size, merged = MERGED_TOGETHER, []
        while (batch_id + 1) % size == 0:
            first, folders = batch_id + 1 - size, _folders(spark, output)
            if (first, batch_id) not in folders:
                parts = _covering(folders, first, batch_id)
                save(_merge(spark.read.parquet(*parts), value), first, batch_id)
                merged += made.intersection(part.rsplit("/", 1)[1] for part in parts)
            size *= MERGED_TOGETHER
        if merged:
            # Those who read the table now may still need the folders merged just now, so earlier ones go.
            for name in replaced:
                old = spark._jvm.org.apache.hadoop.fs.Path(f"{output}/{name}")
                old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
            replaced[:] = merged
    return write


def run_stream(spark: SparkSession, source: str, schema: T.StructType, output: str,
               checkpoint: str, transform: Callable[[DataFrame], DataFrame],
               files_per_batch: int | None = None, bytes_per_batch: int | None = None,
               available_now: bool = True, value: str = "count",
               stateful: Callable[[DataFrame], DataFrame] | None = None):
    """Start a stream over Parquet files under ``source``.

    ``stateful`` is applied to the streaming DataFrame before the batches
    (e.g. a deduplication whose state lives in the checkpoint); ``transform``
    gives the rows of a micro-batch per key, whose ``value`` is added to the
    table under ``output``.  A batch takes ``files_per_batch`` files or about
    ``bytes_per_batch`` bytes.  With ``available_now`` the query processes what
    is there and stops; otherwise it keeps running.  Returns the StreamingQuery.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    stream = reader.parquet(source)
    if stateful is not None:
        stream = stateful(stream)
    writer = (stream.writeStream.foreachBatch(_batch_writer(output, transform, value))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def read_result(spark: SparkSession, output: str, value: str = "count") -> DataFrame:
    """A stream's table: the sum of ``value`` for each key over all batches so far."""
    folders = _covering(_folders(spark, output))
    if not folders:
        raise ValueError(f"no batch has been written to {output}")
    rows = spark.read.parquet(*folders)
    return rows if len(folders) == 1 else _merge(rows, value)


def link_counts_of_fetches(batch: DataFrame) -> DataFrame:
    """Links of every usable fetch in the batch, counted per link."""
    links = links_of_anchors(fetch_anchors(usable_fetches(batch)))
    return count_links(links)


def line_counts(batch: DataFrame) -> DataFrame:
    """Every link-file line counted once, value exactly as stored."""
    return count_links(batch, "value")


def status_windows(batch: DataFrame) -> DataFrame:
    """Attempts per (hour window, status) by fetched_at."""
    return (batch.groupBy(F.window("fetched_at", "1 hour").start.alias("window_start"), "status")
            .agg(F.count(F.lit(1)).alias("n")))


def distinct_saved_rows(stream: DataFrame) -> DataFrame:
    """Drop saved rows already applied (same run_id, link, count).

    A streaming deduplication: the keys seen so far live in the state store
    (RocksDB when configured) inside the checkpoint, so a replay or a restart
    never applies a row twice.
    """
    return stream.dropDuplicates(["run_id", "link", "count"])


def saved_counts_increment(batch: DataFrame) -> DataFrame:
    """Per link: the sum of the new saved rows of the batch."""
    return batch.groupBy("link").agg(F.sum("count").cast("long").alias("count"))
