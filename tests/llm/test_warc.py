import base64
import gzip
import hashlib
import os

import pytest

from tweetlens.llm.warc import archive_pages, arrow_address, page_of, read_archives, record_urn, write_archives

# Made-up pages: empty, null, repeated and odd payloads.
PAGES = [
    (1, "http://a.example/1", "<p>x</p>"), (2, "http://a.example/2", "<p>x</p>"), (9, None, "<p>x</p>"),
    (3, "http://a.example/é", ""), (4, "u", None), (5, "u v", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n"),
    (-6, "u", "é" * 3000), (7, "u", "line\r\nline\n\n"), (8, "u", "<p>y</p>"), (8, "u", "<p>y</p>"),
]


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id bigint, url string, html string, payload string")


def test_round_trip(pages, tmp_path):
    found = {}
    for r in archive_pages(pages, f"file://{tmp_path}/w").collect():
        found.setdefault(r.page_id, r)
    latest = {}
    for page_id, _, html in PAGES:
        latest[html or ""] = max(page_id, latest.get(html or "", page_id))
    assert len(found) == 9
    for page_id, _, html in PAGES:
        raw, r = (html or "").encode(), found[page_id]
        assert r.payload_bytes == len(raw)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        if latest[html or ""] == page_id:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, raw)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", latest[html or ""], None)


def test_same_pages_give_same_files(pages, tmp_path):
    contents = []
    for name in ("a", "b"):
        folder = tmp_path / name
        write_archives(pages.repartition(3 if name == "a" else 5), f"file://{folder}", roll_bytes=1)
        contents.append({p: (folder / p).read_bytes() for p in sorted(os.listdir(folder)) if p.endswith(".warc.gz")})
    assert contents[0] == contents[1]
    assert any("-00001.warc.gz" in name for name in contents[0])
    assert not [p for p in os.listdir(tmp_path / "a") if p.startswith("_")]
    assert b"".join(contents[0].values()) and gzip.decompress(next(iter(contents[0].values()))).startswith(b"WARC/1.1")


def test_small_payloads_can_stay_responses(pages, tmp_path):
    folder = f"file://{tmp_path}/w"
    records = read_archives(write_archives(pages, folder, revisit_from_bytes=1), folder)
    assert {r.page_id for r in records.where("payload_bytes = 0 and record_type = 'response'").collect()} == {3, 4}


def test_damage_is_noticed(pages, tmp_path):
    from tweetlens.llm.warc import make_record, parse_record
    record = bytearray(gzip.decompress(make_record(1, "u", b"payload", None, "1970-01-01T00:00:00Z")))
    record[record.index(b"payload")] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        parse_record(bytes(record))


@pytest.mark.parametrize("page_id", [None, 0, 1, -1, 2**63 - 1, -2**63, 2**62])
def test_identifiers_hold_the_page_id(page_id):
    assert page_of(f"<{record_urn(page_id)}>") == page_id


def test_no_pages_and_no_ids(spark, tmp_path):
    schema = "page_id bigint, url string, html string"
    assert archive_pages(spark.createDataFrame([], schema), f"file://{tmp_path}/none").count() == 0
    unnamed = spark.createDataFrame([(None, None, None), (None, "u", "x"), (1, "u", "x")], schema)
    found = archive_pages(unnamed, f"file://{tmp_path}/some").collect()
    assert sorted((str(r.page_id), r.record_type, r.refers_to or 0) for r in found) == [
        ("1", "response", 0), ("None", "response", 0), ("None", "revisit", 1)]


def test_addresses_of_other_stores():
    assert arrow_address("s3a://bucket/a") == "s3://bucket/a"
    assert arrow_address("hdfs://name:8020/a") == "hdfs://name:8020/a"
    assert arrow_address("/tmp/a b") == "file:///tmp/a b"
    assert arrow_address("file:/tmp/a") == "file:/tmp/a"
