"""Writing web pages to WARC archives and reading them back.

Records are range-partitioned and sorted by page_id, so that the same pages always give
the same files. Every range rolls to a new file when the compressed size reaches a limit.
A file is written under a temporary name and renamed when it is whole, and each range ends
with a manifest that lists its files; a task that runs twice repeats the same bytes and
names. Only files that a manifest lists are read.

Each record is a gzip member of its own. A page whose payload equals that of another is a
``revisit`` of it and carries no payload, but its HTTP header and digest describe the full
payload.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from tweetlens.llm.tables import staged
from tweetlens.session import read_table, scratch_path

ROLL_BYTES = 256 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_ID = 1 << 64


def record_urn(page_id: int | None) -> str:
    """A record's identifier: a custom (version 8) UUID whose low 64 bits hold the page_id."""
    number = _NO_ID if page_id is None else page_id % _NO_ID
    high, low = divmod(number, _NO_ID)
    return uuid.UUID(int=(high << 96) | (8 << 76) | ((low >> 62) << 66) | (2 << 62) | (low % (1 << 62))).urn


def page_of(urn: str) -> int | None:
    """The page_id inside an identifier made by :func:`record_urn`."""
    number = uuid.UUID(urn.strip("<>")).int
    low = ((number >> 66) & 3) << 62 | number % (1 << 62)
    return None if number >> 96 else low - _NO_ID if low >> 63 else low


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record, compressed."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    kind = "revisit" if refers_to is not None else "response"
    header = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_urn(page_id)}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join((url or '').split())}", "Content-Type: application/http; msgtype=response",
        f"WARC-Block-Digest: sha1:{payload_digest(block)}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        header += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <{record_urn(refers_to)}>"]
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


# Addresses as Hadoop writes them, and the schemes PyArrow has for the same stores.
_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def arrow_address(folder: str) -> str:
    """The address of ``folder`` for PyArrow; a path without scheme is a local one."""
    scheme, found, rest = folder.partition("://")
    if found:
        return f"{_SCHEMES.get(scheme.lower(), scheme)}://{rest}"
    return folder if folder.startswith("file:") else f"file://{folder}"


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The store that holds ``folder``, and the folder's path in it.

    Object stores take their credentials from the machine's environment or role, as Hadoop's
    own settings do not reach PyArrow.
    """
    return fs.FileSystem.from_uri(arrow_address(folder))


class _RollingFiles:
    """Files ``<stem>-00000.warc.gz`` and so on, each renamed into place when it is whole."""

    def __init__(self, folder: str, stem: str, roll_bytes: int):
        self.store, self.folder = open_store(folder)
        self.stem, self.roll_bytes, self.names = stem, roll_bytes, []
        self.out, self.size = None, 0

    def write(self, record: bytes) -> None:
        if self.out is None or self.size >= self.roll_bytes:
            self.close()
            self.temporary = f"{self.folder}/_{uuid.uuid4().hex}"
            self.out, self.size = self.store.open_output_stream(self.temporary), 0
        self.out.write(record)
        self.size += len(record)

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self._commit(f"{self.stem}-{len(self.names):05d}.warc.gz")
            self.names.append(f"{self.stem}-{len(self.names):05d}.warc.gz")
            self.out = None

    def _commit(self, name: str) -> None:
        """Rename the finished file, unless another run of this task already gave the same."""
        if self.store.get_file_info(f"{self.folder}/{name}").type == fs.FileType.NotFound:
            self.store.move(self.temporary, f"{self.folder}/{name}")
        else:
            self.store.delete_file(self.temporary)

    def finish(self) -> None:
        self.close()
        self.temporary = f"{self.folder}/_{uuid.uuid4().hex}"
        with self.store.open_output_stream(self.temporary) as out:
            out.write(json.dumps(self.names).encode())
        self._commit(f"{self.stem}.manifest.json")


def _write_range(folder: str, roll_bytes: int, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = _RollingFiles(folder, f"part-{TaskContext.get().partitionId():05d}", roll_bytes)
        page, revisits = None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["page_id"] != page:
                    page, revisits = row["page_id"], {}
                if row["refers_to"] is not None:
                    revisits[row["sha1"]] = row["refers_to"]
                    continue
                payload = row["payload"]
                original = revisits.get(hashlib.sha1(payload).hexdigest()) if revisits else None
                files.write(make_record(page, row["url"], payload, original, date))
        files.finish()
        yield pa.RecordBatch.from_pydict({"files": pa.array([len(files.names)], pa.int64())})

    return run


def write_archives(pages: DataFrame, folder: str, revisit_from_bytes: int = 0,
                   roll_bytes: int = ROLL_BYTES, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) to a new ``folder`` that all
    executors reach; return the file names that its manifests list.

    Of records with equal payloads of at least ``revisit_from_bytes`` bytes, the one with
    the largest page_id is the response and the others revisit it. Null html is an empty
    payload, a null url an empty one. Rows that repeat a page_id give a record each. A null
    page_id is kept, and revisits others but is revisited by none unless all its equals lack
    an id too, in which case all are responses. An empty table gives no files.
    """
    rows = pages.select(
        pages["page_id"].cast("bigint").alias("page_id"), pages["url"].cast("string").alias("url"),
        F.coalesce(pages["html"], F.lit("")).cast("binary").alias("payload"))
    digests = staged(rows.where(F.length("payload") >= revisit_from_bytes)
                     .select("page_id", F.sha1("payload").alias("sha1")), "payloads")
    latest = digests.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = staged(digests.join(latest, "sha1").where("not page_id <=> refers_to").select(
        "page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"),
        "sha1", "refers_to"), "revisits")
    # Each range gets its pages with the notes on which of them are revisits, notes first.
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    everything = (
        revisits.union(rows.select("*", F.lit(None).cast("string"), F.lit(None).cast("bigint")))
        .repartitionByRange(parts, "page_id")
        .sortWithinPartitions("page_id", F.col("refers_to").isNull(), "url", "payload")
    )
    store, root = open_store(folder)
    store.create_dir(root)
    written = everything.mapInArrow(_write_range(folder, roll_bytes, date), "files bigint").agg(F.sum("files")).first()[0]
    with store.open_output_stream(f"{root}/complete.json") as out:
        out.write(json.dumps({"files": written or 0}).encode())
    return list_archives(pages.sparkSession, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The names (``file``) of the archives of a completely written ``folder``."""
    store, root = open_store(folder)
    with store.open_input_stream(f"{root}/complete.json") as mark:
        if not json.loads(mark.read())["files"]:
            return spark.createDataFrame([], "file string")
    return spark.read.text(f"{folder}/*.manifest.json").select(
        F.explode(F.from_json("value", "array<string>")).alias("file"))


def _members(stream) -> Iterator[bytes]:
    """The content of each gzip member of a file, read piece by piece."""
    unpacker, parts, rest = zlib.decompressobj(wbits=31), [], b""
    while rest or (rest := stream.read(1 << 20)):
        parts.append(unpacker.decompress(rest))
        rest = b""
        if unpacker.eof:
            rest = unpacker.unused_data
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(wbits=31), []


def _headers(stream: io.BytesIO) -> dict[str, str]:
    """Named fields up to the next empty line; the first line is skipped."""
    stream.readline()
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def parse_record(record: bytes) -> dict:
    """Fields of one record made by :func:`make_record`; checks the digests."""
    stream = io.BytesIO(record)
    warc = _headers(stream)
    block = stream.read(int(warc["content-length"]))
    if warc["warc-block-digest"] != f"sha1:{payload_digest(block)}":
        raise ValueError(f"damaged record {warc['warc-record-id']}")
    content = io.BytesIO(block)
    http = _headers(content)
    refers_to = warc.get("warc-refers-to")
    return {
        "page_id": page_of(warc["warc-record-id"]), "url": warc["warc-target-uri"],
        "record_type": warc["warc-type"], "payload_bytes": int(http["content-length"]),
        "payload_digest": warc["warc-payload-digest"].removeprefix("sha1:"),
        "refers_to": page_of(refers_to) if refers_to else None,
        "payload": None if refers_to else content.read(),
    }


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """All records of the listed ``files`` of ``folder``, one row each: page_id, url,
    record_type, payload_bytes, payload_digest, refers_to and payload (null for revisits)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        for names in batches:
            for name in names["file"]:
                rows, size = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for record in _members(stream):
                        rows.append(parse_record(record))
                        size += len(record)
                        if size > 4 << 20:
                            yield pd.DataFrame(rows).astype({"refers_to": "Int64", "page_id": "Int64"})
                            rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows).astype({"refers_to": "Int64", "page_id": "Int64"})

    return files.repartition(max(1, files.count())).mapInPandas(
        read, "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
              "refers_to bigint, payload binary")


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to archives in ``folder``, then read the archives back."""
    return read_archives(write_archives(pages, folder), folder)


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages`` below the shared work folder; what the archives then hold."""
    folder = scratch_path(spark, "warc")
    return archive_pages(read_table(spark, data_dir, "pages"), folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
