import gzip
import hashlib
import base64

from pyspark.sql import functions as F

from loanlens.llm.web_archive import convert_arc, read_arc, read_warc

FIELDS = {1: "URL IP-address Archive-date Content-type Archive-length",
          2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}


def arc(version, pages):
    """An archive made up for the test."""
    extra = b" 200 - - 0 x.arc" if version == 2 else b""
    line = lambda url, kind, body: b"%s 1.2.3.4 20200131235958 %s%s %d\n%s\n" % (url, kind, extra, len(body), body)
    out = line(b"filedesc://x.arc", b"text/plain", f"{version} 0 Example\n{FIELDS[version]}\n".encode())
    return out + b"".join(line(u, b"text/html", b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + p) for u, p in pages)


def test_round_trip(spark, workdir):
    odd = [b"", b"\n\nWARC/1.0\r\n\r\nhttp://a 1.2.3.4 20200101000000 text/html 9\n", bytes(range(256)), "é😀".encode(), b"\r\n\r\n"]
    one = [(b"http://a/%d" % i, p) for i, p in enumerate(odd)] + [(b"http://with space/", b"same"), (b"http://line\nbreak 7\n/", b"broken")]
    two = [(b"http://b/0", b"same"), (b"-", b""), (b"http://b/2", b"other")]
    import os
    os.mkdir(f"{workdir}/in")
    open(f"{workdir}/in/1.arc", "wb").write(arc(1, one))
    open(f"{workdir}/in/2.arc.gz", "wb").write(gzip.compress(arc(2, two)) + gzip.compress(b""))
    assert read_arc(spark, f"{workdir}/in").count() == 10
    convert_arc(spark, f"{workdir}/in", f"{workdir}/out", order=F.col("url"))
    rows = read_warc(spark, f"{workdir}/out").collect()
    pages = {u.replace(b"\n", b"%0A"): p for u, p in one + two}
    assert sorted(r.url.encode() for r in rows) == sorted(pages)
    by_id = {r.record_id: r for r in rows}
    assert len(by_id) == 10
    for r in rows:
        page = pages[r.url.encode()]
        first = min(u for u, p in pages.items() if p == page).decode()
        assert r.payload_digest == base64.b32encode(hashlib.sha1(page).digest()).decode() and r.payload_bytes == len(page)
        assert r.captured == "2020-01-31T23:59:58Z" and bytes(r.http) == b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
        if r.url == first:
            assert r.record_type == "response" and bytes(r.payload) == page and r.refers_to is None
        else:
            assert r.record_type == "revisit" and bytes(r.payload) == b"" and by_id[r.refers_to].url == first


def test_files_of_other_writers(spark, workdir):
    # A made-up archive with an information record, a response without extra fields and names in other letter cases.
    record = lambda head, body: b"WARC/1.0\r\n" + head + b"Content-Length: %d\r\n\r\n" % len(body) + body + b"\r\n\r\n"
    page = b"HTTP/1.1 200 OK\r\n\r\nhi"
    with open(f"{workdir}/a.warc.gz", "wb") as f:
        f.write(gzip.compress(record(b"WARC-Type: warcinfo\r\nWARC-Record-ID:<urn:x>\r\n", b"software: x\r\n")))
        f.write(gzip.compress(record(b"warc-type: response\r\nWARC-Target-URI: http://a/\r\n  b\r\n", page)))
    rows = sorted(read_warc(spark, workdir).collect(), key=lambda r: r.record_type)
    assert [(r.record_type, r.record_id, r.url, r.payload_bytes, r.payload_digest) for r in rows] == [
        ("response", None, "http://a/ b", 2, None), ("warcinfo", "<urn:x>", None, 13, None)]
