import gzip
import hashlib
import io

import pytest

from dqforge.llm import warc


def test_all_pages_come_back(spark, tmp_path):
    long = "<p>é WARC/1.1\r\nContent-Length: 3\r\n\r\n</p>" * 9000
    same = "same " * 30
    html = {1: None, 2: "", 3: "short", 4: "short", 5: long, 9: same, 7: same, 8: same, 10: "x" * 99, 11: "x" * 99, None: same}
    rows = [(i, None if i == 5 else f"http://a.example/{i} ü\r\nX: 1", h, "clash") for i, h in html.items()] + [(7, "u", same, "clash")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    archives = warc.write_archives(pages, str(tmp_path / "out"))
    chunks = warc.read_archives(archives, chunk=1000).collect()
    last = [r for r in chunks if r.last]
    assert len(last) == len(rows) == sum(r.records for r in archives.collect())
    for r in last:
        body = (html[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 7) if r.page_id in (8, 9, None) else ("response", None))
    parts = sorted((r for r in chunks if r.page_id == 5), key=lambda r: r.chunk_no)
    assert b"".join(bytes(r.chunk) for r in parts).decode() == long and len(parts) == -(-len(long.encode()) // 1000)
    assert parts[3].payload_digest == hashlib.sha256(long.encode()[:4000]).hexdigest()
    assert {r.target_uri for r in last if r.page_id == 3} == {"http://a.example/3%20%C3%BC%0D%0AX:%201"}


def test_damage_is_found():
    """The archive is made up and then deliberately corrupted."""
    out = io.BytesIO()
    body = b"some payload"
    page = {"page_id": 1, "url": "u", "digest": hashlib.sha256(body).hexdigest(), "refers_to": None}
    warc.write_record(out, page, memoryview(body), "2024-01-01T00:00:00Z")
    plain = gzip.decompress(out.getvalue())
    assert len(list(warc.read_records(io.BytesIO(plain)))) == 1
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(io.BytesIO(plain.replace(b"some", b"sane"))))
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(plain[:-8])))


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, str(tmp_path))).count() == 0
