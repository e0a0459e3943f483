"""Values that pages and logs hold at the edges: rare character references,
odd charset names, missing bases, failing policies, stopped merges."""

import pytest
from pyspark.sql import functions as F

from linkweave.functions.html import unescape_entities
from linkweave.operators.decode import decode_pages
from linkweave.operators.fetchlog import route_fetches
from linkweave.operators.graph import connected_components, hop_distances
from linkweave.operators.resolve import resolve_links_standard
from linkweave.plans import counts


def test_character_references(spark):
    cases = {"&eacute;&uuml;&copy;": "éü©", "&#146;": "’", "&#0000000065;": "A", "&#x00000041;": "A", "a?x=1&amp;y=2": "a?x=1&y=2",
             "?a=1&copy=2": "?a=1&copy=2", "&unknown;": "&unknown;", "&": "&", "&#0;": "�", "&amp": "&"}
    df = spark.createDataFrame(list(cases.items()), "raw string, want string")
    assert df.select(unescape_entities(F.col("raw")).alias("got"), "want").filter("NOT got <=> want").collect() == []


@pytest.mark.parametrize("header,body,charset,text", [
    ("text/html; charset=undefined", b"caf\xc3\xa9", "utf-8", "café"),
    ("text/html; charset=idna", b"a", "utf-8", "a"),
    (None, b'<meta charset="nonsense"><meta charset="windows-1251">\xcf', "windows-1251", None),
    (None, b'<meta data-charset="windows-1251">\xc3\xa9', "utf-8", None),
    (None, b'<meta http-equiv="Content-Type" content="text/html; charset=iso-8859-1">\xe9', "iso-8859-1", None),
])
def test_charset_choice(spark, header, body, charset, text):
    row = decode_pages(spark.createDataFrame([(header, bytearray(body))], "content_type string, body binary")).first()
    assert row.charset == charset
    assert row.html == (text or body.decode(charset))


def test_no_base_gives_an_empty_link(spark):
    df = spark.createDataFrame([("a/b", None), (None, "http://h.test/")], "href string, base_url string")
    assert [r.link for r in resolve_links_standard(df).collect()] == ["", None]


def test_failing_policy_fails_a_count(spark):
    log = spark.createDataFrame([("http://a.test/", "ok"), ("x", "invalid_url")], "url string, status string")
    assert route_fetches(log).count() == 2
    with pytest.raises(Exception, match="rejected by policy"):
        route_fetches(log, on_failure="fail").count()


def test_components_and_hops_of_a_long_chain(spark):
    chain = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    nodes = spark.range(62).withColumnRenamed("id", "node")
    found = {r.node: r.component for r in connected_components(nodes, chain).collect()}
    assert found == {i: 0 if i <= 60 else 61 for i in range(62)}
    steps = chain.filter("a < 12").selectExpr("string(a) src_url", "string(b) dst_url")
    reached = hop_distances(spark.createDataFrame([("0",)], "url string"), steps).collect()
    assert {int(r.url): r.hops for r in reached} == {i: i for i in range(13)}


def test_merge_stopped_before_the_ledger_merges_once(spark, scratch):
    initial = spark.createDataFrame([("a", 5)], "link string, count long")
    saved = spark.createDataFrame([("r1", "a", 2), ("r1", "b", 1)], "run_id string, link string, count long")
    # A table that a stopped merge left behind, made up for the test.
    initial.withColumn("count", F.lit(999).cast("long")).write.parquet(f"{scratch}/m/table/1-left")
    for _ in range(2):
        merged = counts.merge_run_into(spark, f"{scratch}/m", initial, saved, "r1")
        assert {r[0]: r[1] for r in merged.select("link", "count").collect()} == {"a": 7, "b": 1}
