"""Fetch outcomes, JDBC loads, link files and streaming restarts."""

import os

from pyspark.sql import functions as F

from linkweave.operators.counts import diff_counts
from linkweave.sources.linkfiles import read_link_lines
from linkweave.streaming import jobs as S

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}

# Made-up responses for an injected fetcher; no server is involved.
RESPONSES = {
    "https://ok.test/": ("ok", 200, b'<a href="/a">'),
    "https://err.test/": ("http_error", 404, b'<a href="/b">'),
    "https://net.test/": ("network_error", None, None),
}


def test_stream_restart_neither_loses_nor_doubles(spark, scratch, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/link_lines.parquet")
    parts = lines.randomSplit([1.0, 1.0, 1.0, 1.0], seed=7)
    source, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{source}/part{i}")
    S.run_stream(spark, f"{source}/*", S.LINK_LINES_SCHEMA, out, ckpt, S.line_counts,
                 files_per_batch=1).awaitTermination()
    for i, part in enumerate(parts[2:], start=2):
        part.coalesce(1).write.parquet(f"{source}/part{i}")
    second = S.run_stream(spark, f"{source}/*", S.LINK_LINES_SCHEMA, out, ckpt, S.line_counts,
                          files_per_batch=1)
    second.awaitTermination()
    got = {r.link: r["count"] for r in S.read_result(spark, out).collect()}
    expected = {r.value: r["count"] for r in lines.groupBy("value").count().collect()}
    assert got == expected
    assert second.lastProgress["batchId"] >= 3
    assert S.read_result(spark, out).groupBy("link").count().filter("count > 1").isEmpty()
    # A replay of the last batch finds it written already.
    S._batch_writer(out, S.line_counts, "count")(lines, second.lastProgress["batchId"])
    assert {r.link: r["count"] for r in S.read_result(spark, out).collect()} == expected


def test_batches_write_their_own_rows_and_merge_now_and_then(spark, scratch, monkeypatch):
    monkeypatch.setattr(S, "MERGED_TOGETHER", 2)
    out = f"{scratch}/out"
    batches = [spark.createDataFrame([(f"k{i % 3}",), ("all",)], "value string") for i in range(11)]
    write = S._batch_writer(out, S.line_counts, "count")
    for i, batch in enumerate(batches):
        write(batch, i)
        got = {r.link: r["count"] for r in S.read_result(spark, out).collect()}
        assert got == {"all": i + 1} | {f"k{k}": len(range(k, i + 1, 3)) for k in range(min(i + 1, 3))}
    folders = S._folders(spark, out)
    assert len(S._covering(folders)) == 3  # batches 0 to 7, 8 to 9 and 10
    assert spark.read.parquet(folders[10, 10]).count() == 2
    # Replayed by a restarted job, a batch that lies in a merged folder changes nothing.
    S._batch_writer(out, S.line_counts, "count")(batches[9], 9)
    assert S.read_result(spark, out).filter("link = 'all'").first()["count"] == 11


def test_stream_upsert_applies_each_saved_row_once(spark, scratch, data_root):
    saved = spark.read.parquet(f"{data_root}/odd/saved_counts.parquet")
    source, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    saved.coalesce(1).write.parquet(f"{source}/a")
    saved.coalesce(1).write.parquet(f"{source}/b")
    S.run_stream(spark, f"{source}/*", S.SAVED_COUNTS_SCHEMA, out, ckpt, S.saved_counts_increment,
                 files_per_batch=1, stateful=S.distinct_saved_rows).awaitTermination()
    got = {r.link: r["count"] for r in S.read_result(spark, out).collect()}
    expected = {r.link: r.c for r in saved.select("run_id", "link", "count").distinct()
                .groupBy("link").agg(F.sum("count").alias("c")).collect()}
    assert got == expected


def test_diff_counts_as_set_and_as_multiset(spark):
    expected = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3), (None, 3)], "link string, count int")
    actual = spark.createDataFrame([(1, "a"), (3, None), (9, "z")], "count long, link string")
    assert diff_counts(expected, actual).collect() == [("b", 2)]
    assert sorted(map(tuple, diff_counts(expected, actual, distinct=False).collect()), key=str) == [("a", 1), ("b", 2), (None, 3)]
