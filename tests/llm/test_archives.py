import base64
import hashlib
import random

from ferry.llm.archives import parse_arc, parse_archives, read_warc, write_warc

ONE = b"1 0 maker\nURL IP-address Archive-date Content-type Archive-length\n"
TWO = b"2 0 maker\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc(block: bytes, *records: tuple[str, bytes]) -> bytes:
    """A made-up archive: its version block and records with header lines up to the length."""
    parts = [f"filedesc://x.arc 0.0.0.0 19980101000000 text/plain {len(block)}\n".encode(), block, b"\n"]
    for header, body in records:
        parts += [f"{header} {len(body)}\n".encode(), body, b"\n"]
    return b"".join(parts)


PAGE = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n<html>\r\n\r\nWARC/1.0\n\x00\xff</html>"


def test_both_versions_are_parsed():
    first = list(parse_arc(arc(ONE, ("http://a/b c 1.2.3.4 19980102030405 text/html", PAGE), ("dns:a 0.0.0.0 1998 text/dns", b"a\n\nb"))))
    assert [(r.fields["url"], r.body) for r in first] == [("http://a/b c", PAGE), ("dns:a", b"a\n\nb")]
    (second,) = parse_arc(arc(TWO, ("http://a/ 1.2.3.4 19980102030405 text/html 200 abc - 77 x.arc", PAGE)))
    assert second.fields["result-code"] == "200" and second.body == PAGE


def test_round_trip_with_revisits(spark, scratch):
    header = "http://a/ 1.2.3.4 19980102030405 text/html"
    other = PAGE.replace(b"<html>", b"<html>other")
    empty = b"HTTP/1.0 204 No\r\n\r\n"
    rows = [(5, arc(ONE, (header, PAGE))), (3, arc(ONE, (header, PAGE))), (9, arc(ONE, (header, other))), (8, arc(ONE, (header, empty))), (7, arc(ONE, (header, empty)))]
    rows += [(1, None), (2, b""), (3, arc(ONE, (header, PAGE))), (None, arc(ONE, (header, PAGE)))]
    records = parse_archives(spark.createDataFrame(rows, "key long, content binary"))
    write_warc(records, f"{scratch}/warc")
    found = sorted((r["key"] or 0, r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"]) for r in read_warc(spark, f"{scratch}/warc").collect())
    payload, second = PAGE.split(b"\r\n\r\n", 1)[1], other.split(b"\r\n\r\n", 1)[1]
    sha = lambda data: base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert found == [
        (0, "revisit", 3, len(payload), sha(payload)),
        (3, "response", None, len(payload), sha(payload)),
        (3, "response", None, len(payload), sha(payload)),
        (5, "revisit", 3, len(payload), sha(payload)),
        (7, "response", None, 0, sha(b"")),
        (8, "revisit", 7, 0, sha(b"")),
        (9, "response", None, len(second), sha(second)),
    ]
    write_warc(records, f"{scratch}/long", min_revisit_bytes=1000)
    assert {r["record_type"] for r in read_warc(spark, f"{scratch}/long").collect()} == {"response"}
    write_warc(records.limit(0), f"{scratch}/none")
    assert read_warc(spark, f"{scratch}/none").count() == 0


def test_revisits_match_comparing_all_payloads(spark, scratch):
    # Made-up pages: half of them share one payload, some are very long, and one column's name is also used inside.
    rng = random.Random(6)
    bodies = [b"common", *(bytes([65 + i]) * size for i, size in enumerate((0, 1, 5000, 3_000_000)))]
    pages = {key: bodies[0] if rng.random() < 0.5 else rng.choice(bodies) for key in rng.sample(range(-50, 1000), 300)}
    header = "http://a/ 1.2.3.4 19980102030405 text/html"
    rows = [(key, arc(ONE, (header, b"HTTP/1.0 200 OK\r\n\r\n" + body)), "extra") for key, body in pages.items()]
    write_warc(parse_archives(spark.createDataFrame(rows, "key long, content binary, first string").repartition(20)), f"{scratch}/many")
    read = read_warc(spark, f"{scratch}/many").selectExpr("*", "sha1(payload) as sha").drop("payload").collect()
    smallest = {body: min(key for key, other in pages.items() if other == body) for body in bodies}
    assert len(read) == len(pages)
    for r in read:
        body = pages[r["key"]]
        first = smallest[body]
        kept = r["key"] == first
        assert (r["record_type"], r["refers_to"]) == (("response", None) if kept else ("revisit", first))
        assert r["payload_bytes"] == len(body) and r["sha"] == (hashlib.sha1(body).hexdigest() if kept else None)
