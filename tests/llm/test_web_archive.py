import hashlib

from mensis.llm import web_archive as archive

QUOTED = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 3000


def test_pages_come_back_whole(spark, tmp_path):
    rows = [
        (3, "http://a b\r\n", "x" * 200, 1), (1, None, "x" * 200, 1), (2, "", "short", 1), (4, "u", "short", 1), (5, "u", None, 1),
        (6, "u", "é" * 50_000, 1), (7, "u", "é" * 50_000, 1), (6, "u", "é" * 50_000, 1), (8, "u", QUOTED, 1), (None, "u", "z" * 8192, 1),
    ]
    archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest int"), str(tmp_path / "a"))
    found = archive.read_archives(spark, str(tmp_path / "a")).collect()
    assert len(found) == len(rows) and all(row["complete"] for row in found)
    want = sorted((str(i or ""), len((html or "").encode()), i in (3, 7)) for i, _, html, _ in rows)
    assert sorted((r["record_id"].split(":")[2], r["payload_bytes"], r["record_type"] == "revisit") for r in found) == want
    for row in found:
        if row["record_type"] == "response":
            assert row["declared_digest"] == "sha256:" + hashlib.sha256(row["payload"]).hexdigest()
        else:
            assert row["refers_to"].startswith({"3": "<urn:page:1:", "7": "<urn:page:6:"}[row["record_id"].split(":")[2]])


def test_segments_in_any_order_and_missing_ones(spark, tmp_path):
    """Records written by hand, with segments spread over archives and one segment lost."""
    def record(*lines, block):
        return "\r\n".join(["WARC/1.0", *lines, f"Content-Length: {len(block)}", "", block])

    def continuation(origin, number, block, *more):
        return record("WARC-Type: continuation", f"WARC-Segment-Origin-ID: <{origin}>", f"WARC-Segment-Number: {number}", *more, block=block)

    def first(name, block):
        return record("WARC-Type: resource", f"WARC-Record-ID: <{name}>", "WARC-Segment-Number: 1", block=block)

    archives = [
        [continuation("a", 3, "ee", "WARC-Segment-Total-Length: 8"), first("b", "xy")],
        [continuation("b", 3, "z", "WARC-Segment-Total-Length: 4"), continuation("a", 2, "cdd"), first("a", "abc")],
    ]
    for number, records in enumerate(archives):
        text = spark.createDataFrame([(r,) for r in records], "r string").coalesce(1)
        text.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(str(tmp_path / f"n={number}"))
    found = {r["record_id"]: (bytes(r["payload"]), r["complete"]) for r in archive.read_archives(spark, str(tmp_path)).collect()}
    assert found == {"<a>": (b"abccddee", True), "<b>": (b"xyz", False)}


def test_records_cut_anywhere():
    block = b"a\r\n\r\nWARC/1.b\r\n"
    whole = b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"
    separator = archive.RECORD_START.encode()
    for pieces in ((whole * 3).split(separator), [whole * 3]):
        assert [found for _, found in archive.cut_records(iter(pieces))] == [block] * 3
    assert [found for _, found in archive.cut_records(iter([whole[:-8]]))] == [block[:-4]]


def test_chunked_framing():
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
    assert archive.http_payload(head + b"3;x=1\r\nabc\r\nA\r\n0123456789\r\n0\r\n\r\n")[1:] == (b"abc0123456789", True)
    assert archive.http_payload(head + b"3\r\nabc\r\nA\r\n01")[1:] == (b"abc01", False)


def test_no_pages(spark, tmp_path):
    archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "a"))
    assert archive.read_archives(spark, str(tmp_path / "a")).count() == 0
