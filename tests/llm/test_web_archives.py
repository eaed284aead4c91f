"""ARC files of both versions become WARC records that read back in full."""

import gzip
from hashlib import sha1

import pytest

from reelwise.llm import web_archives

V1 = "URL IP-address Archive-date Content-type Archive-length"
V2 = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"


def arc(version, fields, records):
    block = f"{version} 0 Example\n{fields}\n\n".encode()
    parts = [b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain %d\n" % len(block) + block]
    for url, date, body in records:
        middle = " 200 - - 0 a.arc" if version == 2 else ""
        parts.append(f"\n{url} 192.0.2.7 {date} text/html{middle} {len(body)}\n".encode() + body + b"\n")
    return b"".join(parts)


def test_convert_and_read_back(spark, tmp_path):
    page = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n" + b"<p>\r\n\r\nWARC/1.1 \xff\xfe" * 100
    small = b"HTTP/1.0 200 OK\r\n\r\nsame"
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/one.arc").write_bytes(arc(1, V1, [("http://a/x y", "20010203040506", page), ("http://b/", "20010203040507", small)]))
    (tmp_path / "arc/two.arc.gz").write_bytes(gzip.compress(arc(2, V2, [
        ("http://c/", "20020203040506", page), ("http://d/", "20010203040508", small), ("dns:d", "20010203040509", b"192.0.2.7"),
        ("http://e/", "20010203040510", b"HTTP/1.0 204 No Content\r\n\r\n")])))
    web_archives.convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    found = {r.uri: r for r in web_archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert {u: r.record_type for u, r in found.items()} == {
        "http://a/x y": "revisit", "http://b/": "response", "http://c/": "response", "http://d/": "response", "dns:d": "resource",
        "http://e/": "response"}
    old, new = found["http://a/x y"], found["http://c/"]
    body = page.partition(b"\r\n\r\n")[2]
    assert new.payload == body and old.payload is None and old.payload_bytes == len(body)
    assert old.payload_digest == new.payload_digest == sha1(body).hexdigest()
    assert (old.refers_to, old.refers_to_date, new.date) == (new.record_id, "2002-02-03T04:05:06Z", "2002-02-03T04:05:06Z")
    assert found["http://e/"].payload == b"" and found["dns:d"].payload == b"192.0.2.7"


def test_archives_of_equal_names_and_odd_addresses(spark, tmp_path):
    page = b"HTTP/1.0 200 OK\r\n\r\n" + b"same text " * 200
    for folder in "abc":
        (tmp_path / "arc" / folder).mkdir(parents=True)
        (tmp_path / "arc" / folder / "one.arc").write_bytes(arc(1, V1, [(f"filedesc://{folder}", "20010203040506", page)]))
    web_archives.convert(spark, str(tmp_path / "arc/*"), str(tmp_path / "warc"))
    found = web_archives.read_warc(spark, str(tmp_path / "warc")).collect()
    assert {r.uri for r in found} == {"filedesc://a", "filedesc://b", "filedesc://c"} and len({r.record_id for r in found}) == 3
    assert sorted(r.record_type for r in found) == ["response", "revisit", "revisit"]


@pytest.mark.parametrize("data", [b"http://a/ 1 2 3 4\nabcd", arc(1, V1, [("http://a/", "2001", b"abcdef")])[:-4]])
def test_broken_files_are_errors(data):
    with pytest.raises(ValueError):
        list(web_archives.arc_records(data))
