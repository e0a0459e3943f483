"""Reading stored per-page link files (plain text, one link per line).

There is a file for every page, most of them tiny, so tasks list and read them
and the driver names only the folders to start from.
"""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkweave.session import file_tasks, ship_package

# A longer file is read by several tasks, this many bytes each.
RANGE_BYTES = 16 << 20
BATCH_ROWS = 10_000

Batches = Iterator[pa.RecordBatch]


def _list_folders(recursive: bool) -> Callable[[Batches], Batches]:
    """Replaces each folder by what lies in it, hidden names left out."""
    def run(batches: Batches) -> Batches:
        import pyarrow.fs as pafs
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if not row["is_folder"]:
                    found.append(row)
                    continue
                fs, root = pafs.FileSystem.from_uri(row["uri"])
                base = row["path"] or root
                for info in fs.get_file_info(pafs.FileSelector(base, recursive=recursive)):
                    is_folder = info.type == pafs.FileType.Directory
                    inner = info.path[len(base):].strip("/").split("/")
                    if not any(part.startswith((".", "_")) for part in inner) and not (is_folder and recursive):
                        found.append({"uri": row["uri"], "path": info.path, "is_folder": is_folder, "size": info.size or 0})
            for at in range(0, len(found), BATCH_ROWS):
                yield pa.RecordBatch.from_pylist(found[at:at + BATCH_ROWS], schema=batch.schema)
    return run


def _page_file(path: str) -> str | None:
    """The file name that a folder ``file=...`` stands for, as Spark reads partitions."""
    name = re.search(r"/file=([^/]*)/[^/]*$", path)
    if name is None or name[1] == "__HIVE_DEFAULT_PARTITION__":
        return None
    return re.sub("%([0-9A-Fa-f]{2})", lambda code: chr(int(code[1], 16)), name[1])


def _read_ranges(batches: Batches) -> Batches:
    """The lines that begin in each range of a file, without their line break."""
    import pyarrow.fs as pafs
    names = ("file", "path", "begin", "value")
    types = (pa.string(), pa.string(), pa.int64(), pa.binary())

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    rows = []
    for batch in batches:
        for row in batch.to_pylist():
            fs, root = pafs.FileSystem.from_uri(row["uri"])
            path, at = row["path"] or root, row["start"]
            name = _page_file(path)
            with io.BufferedReader(fs.open_input_file(path)) as file:
                if at:
                    # A line that is under way belongs to the range before.
                    file.seek(at - 1)
                    at += len(file.readline()) - 1
                while at < row["start"] + RANGE_BYTES and (line := file.readline()):
                    rows.append((name, path, at, line.removesuffix(b"\n")))
                    at += len(line)
                    if len(rows) == BATCH_ROWS:
                        yield batch_of(rows)
                        rows = []
    if rows:
        yield batch_of(rows)


def _lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Every line under ``paths``: file, path, begin (its first byte), value."""
    ship_package(spark)
    roots = []
    for path in paths:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        found = place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place)
        if not found:
            raise FileNotFoundError(f"path does not exist: {path}")
        roots += [(f.getPath().toUri().toString(), None, f.isDirectory(), f.getLen()) for f in found]
    places, tasks = "uri string, path string, is_folder boolean, size long", file_tasks(spark)
    top = spark.createDataFrame(roots, places).mapInArrow(_list_folders(recursive=False), places)
    files = top.repartition(tasks, "path").mapInArrow(_list_folders(recursive=True), places)
    ranges = files.select("uri", "path", F.explode(F.sequence(F.lit(0).cast("long"), "size", F.lit(RANGE_BYTES).cast("long"))).alias("start"))
    return (ranges.repartition(tasks, "path", "start")
            .mapInArrow(_read_ranges, "file string, path string, begin long, value binary")
            .withColumn("value", F.col("value").cast("string")))


def read_link_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of every file under ``paths``: column ``link``.

    Blank lines give ''; spaces and escape text are kept.  Lines end with a line
    feed, a carriage return or both.  The suffix of a file name does not matter.
    """
    lines = _lines(spark, [paths] if isinstance(paths, str) else list(paths))
    return lines.select(F.explode(F.split(F.regexp_replace("value", "\r$", ""), "\r")).alias("link"))


def read_link_files_numbered(spark: SparkSession, path: str) -> DataFrame:
    """Files written by ``write_link_lines`` with their line numbers.

    Columns: file (the page's file name), pos (1-based line number), link.
    Lines are read one by one, a long file by several tasks; where a line begins
    in its file gives its number.
    """
    in_file = Window.partitionBy("file").orderBy("path", "begin")
    return _lines(spark, [path]).select("file", F.row_number().over(in_file).cast("int").alias("pos"),
                                        F.col("value").alias("link"))
