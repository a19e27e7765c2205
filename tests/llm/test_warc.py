"""Web archives: exact round trips, deduplicated payloads, and damaged files."""

import base64
import gzip
import hashlib
import io

import pytest

from vendorlens.llm.warc import archive, digest, members, read_archives, record, records


def test_round_trip(spark, tmp_path):
    html = ["<p>é</p>", None, "", "<p>é</p>", "x" * 300_000, "a\r\n\r\nb", "<p>é</p>", ""]
    rows = [(10 - i, f"http://example.org/{i}\n", h, "x") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    got = {r.page_id: r for r in archive(pages, f"file://{tmp_path}/warc").collect()}
    assert len(got) == len(rows)
    for page_id, url, h, _ in rows:
        data = (h or "").encode()
        same = min(p for p, _, other, _ in rows if (other or "") == (h or ""))
        r = got[page_id]
        assert r.payload_bytes == len(data)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if same == page_id else ("revisit", same))
        assert (None if r.payload is None else bytes(r.payload)) == (data if same == page_id else None)


def test_members_stand_alone():
    parts = [record(i, None, bytes([i]) * i * 90_000, digest(bytes([i]) * i * 90_000)) for i in range(9)]
    assert [*members(io.BytesIO(b"".join(parts)))] == [gzip.decompress(p) for p in parts]


def test_damage_is_noticed():
    good = record(1, "u", b"payload", digest(b"payload"))
    assert [b for _, b in records(io.BytesIO(good))] == [b"payload"]
    for wrong in (b"paYload", b"payload longer", b"pay"):
        bad = gzip.compress(gzip.decompress(good).replace(b"payload", wrong))
        with pytest.raises(ValueError):
            list(records(io.BytesIO(bad)))
    with pytest.raises(ValueError):
        list(records(io.BytesIO(good[:-9])))


def test_archives_of_other_writers(spark, tmp_path):
    # made up by the rules of the format: no block digest, other letter case, a folded field, a record about the crawl
    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>a\r\n\r\nb</p>"
    head = b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n"
    info = head % b"warcinfo" + b"Content-Length: 2\r\n\r\nhi\r\n\r\n"
    answer = (head % b"response" + b"warc-target-uri:http://example.org/\r\nX-Note: a\r\n b\r\n"
              b"Content-Type: application/http; msgtype=response\r\ncontent-length: %d\r\n\r\n" % len(page) + page + b"\r\n\r\n")
    path = tmp_path / "other.warc.gz"
    path.write_bytes(gzip.compress(info) + gzip.compress(answer))
    row, = read_archives(spark.createDataFrame([(str(path),)], "path string"), f"file://{tmp_path}").collect()
    payload = b"<p>a\r\n\r\nb</p>"
    assert (row.page_id, row.url, row.payload_bytes, row.record_type) == (None, "http://example.org/", len(payload), "response")
    assert bytes(row.payload) == payload and row.payload_digest == digest(payload)


def test_records_state_what_the_format_requires():
    fields, _ = next(records(io.BytesIO(record(1, "u", b"x", digest(b"x")))))
    assert {"warc-type", "warc-record-id", "warc-date", "content-length"} <= fields.keys()


def test_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert archive(none, f"file://{tmp_path}/warc").count() == 0
