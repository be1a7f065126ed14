import base64
import hashlib
import io
import zipfile
import zlib

import pytest

from fleet_health.llm.web_archive import read_archives, write_archives

SCHEMA = "page_id long, url string, html string, payload string, size string, bitmap string"


def pages(spark, rows):
    return spark.createDataFrame([(*row, "a", "b", "c") for row in rows], SCHEMA)


@pytest.mark.parametrize("range_bytes", [1, 1 << 23])
def test_pages_come_back_whole(spark, range_bytes):
    rows = [(i, f"http://example.com/{i}", f"<p>Grüße {i % 7} \r\n\r\n WARC/1.1</p>") for i in range(50)]
    rows += [(50, None, None), (51, "http://example.com/a b\r\nc", ""), (52, "", "x" * 3_000_000)]
    records = read_archives(write_archives(pages(spark, rows), archive_bytes=2000), range_bytes=range_bytes).collect()
    last = {}
    for page_id, _, html in rows:
        last[html or ""] = max(page_id, last.get(html or "", 0))
    html = {page_id: text or "" for page_id, _, text in rows}
    assert sorted(r.page_id for r in records) == sorted(html)
    for r in records:
        body, keeper = html[r.page_id].encode(), last[html[r.page_id]]
        assert r.payload_bytes == len(body)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        if r.page_id == keeper:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, body)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", keeper, None)


def test_small_pages_are_never_revisits(spark):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd"), (4, "v", "abcd"), (None, "w", "abcd")]
    found = read_archives(write_archives(pages(spark, rows), least_bytes=3), with_payload=False).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in found) == [
        (0, "response", 0), (1, "response", 0), (2, "response", 0), (3, "revisit", 4), (4, "response", 0), (4, "response", 0)
    ]


def test_no_pages(spark):
    assert read_archives(write_archives(pages(spark, []))).count() == 0


def foreign_record(kind, body):
    return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


def test_archives_of_other_tools(spark, tmp_path):
    """A directory in ZIP64 form (over 65,535 files), no index, and a WARC file that is not packed."""
    http = b"HTTP/1.1 200 OK\r\n\r\nhello"
    with zipfile.ZipFile(tmp_path / "many.wacz", "w") as archive:
        for i in range(66_000):
            archive.writestr(f"notes/{i}", b"")
        archive.writestr("archive/a.warc.gz", b"".join(zlib.compress(foreign_record(k, http), wbits=31) for k in ("warcinfo", "response")))
        archive.writestr("archive/b.warc", foreign_record("response", http) + foreign_record("request", b"GET / HTTP/1.1\r\n\r\n"))
    found = read_archives(spark.createDataFrame([(str(tmp_path / "many.wacz"),)], "path string")).collect()
    assert [(r.page_id, r.record_type, bytes(r.payload)) for r in found] == [(None, "response", b"hello")] * 2


def test_packed_members_are_refused(spark, tmp_path):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("archive/a.warc", foreign_record("response", b"x" * 100))
    (tmp_path / "packed.zip").write_bytes(packed.getvalue())
    with pytest.raises(Exception, match="cannot be read by ranges"):
        read_archives(spark.createDataFrame([(str(tmp_path / "packed.zip"),)], "path string")).collect()
