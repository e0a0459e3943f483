"""Stored link files: one for every page, so the cost lies in their number."""

import time

from linkweave.operators.linkfiles import file_page_key
from linkweave.sources import linkfiles as files


def stage_sizes(spark, group, action):
    """What ``action`` returns and the number of tasks of every stage it ran."""
    spark.sparkContext.setJobGroup(group, group)
    try:
        result = action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds}
    return result, [info.numTasks for info in map(tracker.getStageInfo, stages) if info]


def page_lines(spark, pages=60):
    return spark.range(pages * 3).selectExpr(
        "concat('k[', id % {0}, ']') AS page_key".format(pages), "CAST(id DIV {0} + 1 AS int) AS pos".format(pages),
        "concat('https://h.test/ü/', id) AS link").coalesce(1)


def test_long_files_are_read_in_ranges(spark, scratch, monkeypatch):
    texts = {"a": "one\r\ntwo\rthree\n\n x \nlast", "b": "", "c": "\n", "d": "0123456789\n" * 5 + "é" * 30}
    for name, text in texts.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(text)
    expected = ["one", "two", "three", "", " x ", "last", "", *["0123456789"] * 5, "é" * 30]
    assert sorted(r.link for r in files.read_link_lines(spark, scratch).collect()) == sorted(expected)
    text, found = (texts["a"] + "\n" + texts["d"]).encode(), []
    with open(f"{scratch}/e", "wb") as out:
        out.write(text)
    monkeypatch.setattr(files, "RANGE_BYTES", 11)
    for start in range(0, len(text) + 1, 11):
        ranges = files.pa.RecordBatch.from_pylist([{"uri": f"file:{scratch}/e", "path": None, "start": start}])
        found += [v for b in files._read_ranges(iter([ranges])) for v in b.column(3).to_pylist()]
    assert found == text.split(b"\n")


def test_page_key_of_a_long_path_is_found_at_once(spark):
    path = spark.range(1).selectExpr("concat(repeat('x', 400000), '/key') AS file_path")
    start = time.time()
    assert path.select(file_page_key("file_path")).first()[0] == "key"
    assert time.time() - start < 10
