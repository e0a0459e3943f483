"""WARC archives as a Spark data source: ``spark.read.format("warc")``.

Reading plans one partition for each large file or group of small ones.  A
record's headers are parsed first; filters on header columns are applied there,
and the payload of a record that they drop, or that the schema doesn't ask for,
is skipped without being decoded.  That needs no look at the payload: plain
files are sought over it, and compressed records written here carry their own
length.

Writing makes ``.warc.gz`` files with one gzip member for each record.  Files
appear only when the whole write has succeeded.

Paths are URIs of a store that ``pyarrow.fs`` opens (a shared folder, HDFS or an
object store).
"""

from __future__ import annotations

import io
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    IsNotNull, StringStartsWith, WriterCommitMessage)

from linkweave.session import ship_package

#: Columns that come from one header each.
HEADER_COLUMNS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To",
}
#: ``payload_bytes`` is the size of the whole payload, for a revisit that of the record it refers to.
SCHEMA = ", ".join(f"{name} string" for name in HEADER_COLUMNS) + ", payload_bytes long, payload binary"
#: Files are begun anew at this size, and small ones are read together up to it.
FILE_BYTES, PARTITION_BYTES = 1 << 30, 64 << 20
_BUFFER_BYTES, _READ_BYTES, _BATCH_BYTES = 1 << 20, 1 << 14, 4 << 20
_URIS = ("record_id", "refers_to")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    store, inner = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return store, inner.rstrip("/")


# --- records ---------------------------------------------------------------

def _header_lines(pairs: Iterable[tuple[str, object]]) -> bytes:
    """Header lines of the values that are there; line breaks in a value are percent-escaped."""
    lines = [f"{k}: {str(v).replace(chr(13), '%0D').replace(chr(10), '%0A')}\r\n" for k, v in pairs if v is not None]
    return "".join(lines).encode("utf-8", "replace")


def format_record(row: dict) -> bytes:
    """A response or revisit record as it stands in an archive, uncompressed.

    The block is an HTTP response, of which a revisit has the headers only.
    """
    payload, revisit = row["payload"] or b"", row["record_type"] == "revisit"
    size = row["payload_bytes"] if revisit else len(payload)
    block = b"HTTP/1.1 200 OK\r\n" + _header_lines([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", size)]) + b"\r\n"
    block += b"" if revisit else payload
    values = {k: f"<{row[k]}>" if k in _URIS and row[k] is not None else row[k] for k in HEADER_COLUMNS}
    head = [(HEADER_COLUMNS[k], v) for k, v in values.items()]
    head += [("WARC-Profile", _PROFILE if revisit else None), ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    return b"WARC/1.1\r\n" + _header_lines(head) + b"\r\n" + block + b"\r\n\r\n"


def compress_record(record: bytes) -> bytes:
    """One gzip member whose extra field ``sl`` tells its compressed and plain length."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    length = 10 + 2 + 12 + len(body) + 8
    extra = struct.pack("<2sHII", b"sl", 8, length & 0xFFFFFFFF, len(record) & 0xFFFFFFFF) if length < 1 << 32 else b"xx\x08\x00" + bytes(8)
    return struct.pack("<4BI2BH", 31, 139, 8, 4, 0, 0, 255, len(extra)) + extra + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _member_length(start: bytes) -> int | None:
    """The length that a gzip member tells of itself in its extra field."""
    if len(start) < 24 or not start[3] & 4:
        return None
    name, size, length = start[12:14], *struct.unpack("<HI", start[14:20])
    return length if name == b"sl" and size == 8 else None


class _Block:
    """The bytes of a record from its first header on, decoded as far as they are asked for."""

    def __init__(self, more: Callable[[], bytes]):
        self._more, self._data, self._at = more, bytearray(), 0

    def _grow(self) -> bool:
        new = self._more()
        self._data += new
        return bool(new)

    def head(self) -> bytes:
        """Everything up to the next empty line, which is left out."""
        look = self._at
        while (end := self._data.find(b"\r\n\r\n", look)) < 0:
            look = max(self._at, len(self._data) - 3)
            if not self._grow():
                end = len(self._data)
                break
        found, self._at = bytes(self._data[self._at:end]), end + 4
        return found

    def read(self, size: int) -> bytes:
        while len(self._data) < self._at + size and self._grow():
            pass
        return bytes(self._data[self._at:self._at + size])

    def position(self) -> int:
        return self._at


def _fields(head: bytes) -> dict[str, str]:
    """Header values by lower-case name; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if colon:
            found.setdefault(name.strip().lower(), value.strip())
    return found


def _plain_records(file, size: int) -> Iterator[tuple[dict[str, str], _Block]]:
    at = 0
    while at < size:
        def more() -> bytes:
            nonlocal place
            file.seek(place)
            data = file.read(_READ_BYTES)
            place += len(data)
            return data

        place, block = at, _Block(more)
        fields = _fields(block.head())
        if "content-length" not in fields:
            raise ValueError(f"no WARC record at byte {at}")
        start = at + block.position()
        yield fields, block
        at = start + int(fields["content-length"]) + 4


def _compressed_records(file, size: int) -> Iterator[tuple[dict[str, str], _Block]]:
    at = 0
    while at < size:
        file.seek(at)
        data = file.read(_READ_BYTES)
        length, inflate, place = _member_length(data), zlib.decompressobj(31), at + len(data)

        def more() -> bytes:
            nonlocal data, place
            while not inflate.eof:
                if not data:
                    file.seek(place)
                    data = file.read(_READ_BYTES)
                    place += len(data)
                    if not data:
                        raise ValueError(f"the record at byte {at} is cut off")
                plain = inflate.decompress(data, 1 << 12 if inflate_little else _BATCH_BYTES)
                data = inflate.unconsumed_tail
                if plain:
                    return plain
            return b""

        inflate_little = True  # for the headers
        block = _Block(more)
        fields = _fields(block.head())
        inflate_little = False
        yield fields, block
        if length is None:  # the end shows only when everything is decoded
            while more():
                pass
            length = place - len(inflate.unused_data) - at
        at += length


def _accepts(filters: list[Filter], row: dict[str, str | None]) -> bool:
    for f in filters:
        value = row[f.attribute[0]]
        if value is None or (isinstance(f, EqualTo) and value != f.value) or (isinstance(f, In) and value not in f.value) \
                or (isinstance(f, StringStartsWith) and not value.startswith(f.value)):
            return False
    return True


def read_records(file, size: int, compressed: bool, columns: list[str], filters: list[Filter]) -> Iterator[dict]:
    """Rows of one archive: headers first, payloads only where they are wanted."""
    sized = {"payload", "payload_bytes"} & set(columns)
    for fields, block in (_compressed_records if compressed else _plain_records)(file, size):
        row: dict = {k: fields.get(h.lower()) for k, h in HEADER_COLUMNS.items()}
        row |= {k: row[k].removeprefix("<").removesuffix(">") for k in _URIS if row[k]}
        if not _accepts(filters, row):
            continue
        row |= {"payload": None, "payload_bytes": None}
        if sized:
            start, left = block.position(), int(fields["content-length"])
            http = _fields(block.head()) if fields.get("content-type", "").startswith("application/http") else {}
            left -= block.position() - start
            if row["record_type"] == "revisit":
                row["payload_bytes"] = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
            else:
                row["payload_bytes"] = left
                row["payload"] = block.read(left) if "payload" in columns else None
        yield row


# --- the data source ---------------------------------------------------------

@dataclass
class _Files(InputPartition):
    files: list[tuple[str, int]] = field(default_factory=list)

    def __init__(self, files: list[tuple[str, int]]):
        super().__init__(None)
        self.files = files


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: T.StructType):
        self._path, self._schema, self._filters = path, schema, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith)) and len(f.attribute) == 1 and f.attribute[0] in HEADER_COLUMNS:
                self._filters.append(f)
            else:
                yield f

    def partitions(self) -> list[_Files]:
        store, inner = _open_store(self._path)
        info = store.get_file_info(inner)
        found = [info] if info.is_file else store.get_file_info(fs.FileSelector(inner, recursive=True))
        hidden = re.compile(r"/[._]")
        groups, size = [[]], 0
        for x in sorted(found, key=lambda x: x.path):
            if x.is_file and re.search(r"\.warc(\.gz)?$", x.path) and not hidden.search(x.path[len(inner):]):
                if groups[-1] and size + x.size > PARTITION_BYTES:
                    groups.append([])
                    size = 0
                groups[-1].append((x.path, x.size))
                size += x.size
        return [_Files(g) for g in groups]

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        schema, columns = to_arrow_schema(self._schema), self._schema.names
        store, _ = _open_store(self._path)
        rows, held = [], 0
        for path, size in partition.files:
            with io.BufferedReader(store.open_input_file(path), _BUFFER_BYTES) as file:
                for row in read_records(file, size, path.endswith(".gz"), columns, self._filters):
                    rows.append({k: row[k] for k in columns})
                    held += 500 + len(row["payload"] or b"")
                    if held > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class _Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Tasks write below a folder of this run, which the commit empties and removes."""

    def __init__(self, path: str):
        self._path, self._run = path, f"_writing-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, inner = _open_store(self._path)
        folder = f"{inner}/{self._run}"
        store.create_dir(folder, recursive=True)
        names, out, size = [], None, 0
        now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        try:
            for batch in iterator:
                for row in batch.to_pylist():
                    if out is None or size > FILE_BYTES:
                        if out is not None:
                            out.close()
                        names.append(f"{uuid.uuid4().hex}.warc.gz")
                        out = store.open_output_stream(f"{folder}/{names[-1]}", compression=None)
                        info = b"format: WARC File Format 1.1\r\n"
                        head = [("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), ("WARC-Date", now),
                                ("Content-Type", "application/warc-fields"), ("Content-Length", len(info))]
                        size = out.write(compress_record(b"WARC/1.1\r\n" + _header_lines(head) + b"\r\n" + info + b"\r\n\r\n"))
                    record = compress_record(format_record(row | {"date": row["date"] or now}))
                    out.write(record)
                    size += len(record)
        finally:
            if out is not None:
                out.close()
        return _Written(names)

    def commit(self, messages: list[_Written | None]) -> None:
        store, inner = _open_store(self._path)
        store.create_dir(inner, recursive=True)
        for name in [n for m in messages if m for n in m.names]:
            store.move(f"{inner}/{self._run}/{name}", f"{inner}/{name}")
        self.abort(messages)

    def abort(self, messages: list[_Written | None]) -> None:
        """Remove what this run's tasks wrote and didn't commit."""
        store, inner = _open_store(self._path)
        if store.get_file_info(f"{inner}/{self._run}").type == fs.FileType.Directory:
            store.delete_dir(f"{inner}/{self._run}")


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(path)`` and ``df.write.format("warc").mode("append").save(path)``.

    A schema given to the reader with fewer columns saves decoding the others.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: T.StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: T.StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write with mode('append')")
        return WarcWriter(self.options["path"])


def register_warc(spark: SparkSession) -> None:
    """Make the format known to a session, with filters pushed down to it."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Records of all archives below ``path``; only ``columns`` are decoded."""
    register_warc(spark)
    reader = spark.read.format("warc")
    if columns is not None:
        kinds = T.StructType.fromDDL(SCHEMA)
        reader = reader.schema(T.StructType([kinds[c] for c in columns]))
    return reader.load(path)


def write_pages(pages: DataFrame, path: str, id_column: str = "page_id", least_bytes: int = 100) -> None:
    """Archive ``pages`` (an id, url, html), one record for each row.

    Of pages whose html has the same bytes, at least ``least_bytes`` of them,
    the one with the smallest id is a response and the others revisit it.  A
    null html is empty.  Rows that repeat an id and html are alike: all are
    responses or all revisits.  A page without an id is always a response and
    never referred to.  Other columns are left out.
    """
    register_warc(pages.sparkSession)
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col(id_column).alias("id"), "url", html.alias("payload"), F.sha2(html, 256).alias("digest"))
    # Which pages revisit others follows from ids and digests, so that payloads aren't dealt out by digest.
    narrow = pages.filter(F.octet_length("payload") >= least_bytes).filter("id IS NOT NULL").select("id", "digest")
    first = narrow.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    revisits = narrow.join(first, "digest").filter("id > first").select("id", "digest", "first").distinct()
    urn = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    revisit = F.col("first").isNotNull()
    pages.join(revisits, ["id", "digest"], "left").select(
        F.coalesce(urn("id"), F.concat(F.lit("urn:uuid:"), F.uuid())).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), F.col("url").alias("target_uri"),
        F.lit(None).cast("string").alias("date"), F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        urn("first").alias("refers_to"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The records of archived pages: page_id (as text), url, payload_bytes,
    payload_digest, record_type, refers_to (a page_id as text) and payload.

    A response's size and digest are those of the payload as read.
    """
    records = read_warc(spark, path).filter(F.col("record_type").isin("response", "revisit"))
    page = lambda c: F.when(F.col(c).startswith("urn:page:"), F.substring(c, 10, 2**31 - 1))
    response = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"), F.col("target_uri").alias("url"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"), "payload")
