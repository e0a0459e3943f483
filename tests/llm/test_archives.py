"""WARC archives: exact round trips, revisits, headers first, filters pushed down."""

import gzip
import hashlib
import io
from collections import Counter

import pytest

from linkweave.llm import jobs, warc
from linkweave.llm.warc import read_pages, read_records, read_warc, write_pages

LONG = "<p>" + "täglich 𐍈 \r\n\r\n" * 20
# Made-up pages: nulls, copies, repeated rows, texts that look like records.
PAGES = [(3, "http://a.test/", LONG), (1, "http://b.test/\r\nWARC-Type: x", LONG), (1, "http://b.test/\r\nWARC-Type: x", LONG),
         (7, None, LONG), (4, "u", "short"), (5, "u", "short"), (None, "n", LONG), (8, "e", ""), (9, "e", None),
         (10, "w", "WARC/1.1\r\nContent-Length: 5\r\n\r\n" + "x" * 300000)]


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, payload string")


def test_pages_come_back_whole(spark, pages, scratch):
    write_pages(pages, f"{scratch}/warc")
    found = read_pages(spark, f"{scratch}/warc").collect()
    want = Counter()
    for i, _, html in PAGES:
        data = (html or "").encode()
        revisit = html == LONG and i not in (1, None)
        want[i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", 1 if revisit else None, None if revisit else data] += 1
    number = lambda x: None if x is None else int(x)
    assert Counter((number(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, number(r.refers_to),
                    None if r.payload is None else bytes(r.payload)) for r in found) == want
    assert {r.url for r in found if r.page_id == "1"} == {"http://b.test/%0D%0AWARC-Type: x"}


def test_filters_reach_the_reader(spark, pages, scratch):
    write_pages(pages, f"{scratch}/warc")
    found = read_warc(spark, f"{scratch}/warc", ["record_id", "record_type"]).filter("record_type = 'revisit' AND record_id LIKE 'urn:page:%'")
    assert sorted(r.record_id for r in found.collect()) == ["urn:page:3", "urn:page:7"]
    assert "Filter (" not in found._jdf.queryExecution().executedPlan().toString()
    assert read_warc(spark, f"{scratch}/warc").filter("record_type = 'warcinfo'").count() >= 1


def test_unwanted_payloads_are_not_read(spark):
    rows = [{**dict.fromkeys(warc.HEADER_COLUMNS), "record_id": str(i), "record_type": "response", "payload": b"%d" % i * 3_000_000, "payload_bytes": 0} for i in range(3)]
    plain = [warc.format_record(r) for r in rows]

    class Counted(io.BytesIO):
        taken = 0

        def read(self, size=-1):
            data = super().read(size)
            self.taken += len(data)
            return data

    for data, compressed in ((b"".join(plain), False), (b"".join(map(warc.compress_record, plain)), True)):
        file = Counted(data)
        wanted = [warc.EqualTo(("record_id",), "1")]
        found = list(read_records(file, len(data), compressed, ["record_id", "payload"], wanted))
        assert [r["payload"] for r in found] == [rows[1]["payload"]]
        assert file.taken < len(data) / 2 + 100_000 or compressed
        assert len(list(read_records(file, len(data), compressed, ["record_id"], []))) == 3
    # Members of other writers don't tell their length and are decoded to their end.
    foreign = b"".join(map(gzip.compress, plain))
    assert [r["payload"] for r in read_records(io.BytesIO(foreign), len(foreign), True, ["payload"], [])] == [r["payload"] for r in rows]
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(b"junk"), 4, False, ["payload"], []))


def test_empty_table_and_second_write(spark, pages, scratch):
    write_pages(pages.limit(0), f"{scratch}/warc")
    assert read_pages(spark, f"{scratch}/warc").count() == 0
    write_pages(pages, f"{scratch}/warc")
    write_pages(pages, f"{scratch}/warc")
    assert read_pages(spark, f"{scratch}/warc").count() == 2 * len(PAGES)


def test_archive_job_describes_every_page(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.001/pages.parquet").collect()
    first = {}
    for p in sorted(pages, key=lambda p: p.page_id):
        first.setdefault(p.html, p.page_id)
    want = {(p.page_id, len(p.html.encode()), hashlib.sha256(p.html.encode()).hexdigest(),
             "response" if first[p.html] == p.page_id else "revisit", None if first[p.html] == p.page_id else first[p.html])
            for p in pages}
    assert set(map(tuple, jobs.archive_pages(spark, f"{data_root}/sf0.001").collect())) == want
