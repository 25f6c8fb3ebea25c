"""Web archives: pages written as WARC records, and records read back whole.

The writer stores every distinct payload once. A page whose payload was
stored before becomes a ``revisit`` that refers to the first page. Payloads
travel in chunked transfer framing, and a record longer than a segment goes
on in ``continuation`` records.

The reader streams gzip archives of any size through Spark's text reader,
with the start of a record as line separator. Records are cut by their stated
length alone, so a page that quotes an archive stays whole. Segments are
grouped by the identifier of the record that they continue, ordered by
segment number and checked against the stated total length. Then the
transfer framing is removed. Records in one piece take no part in the grouping.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mensis.sources.tables import new_work_dir, table

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
# Shorter payloads are stored again rather than referred to.
REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_START = "\r\n\r\nWARC/1."
BATCH_BYTES = 8 << 20

SEGMENTS = "record_id string, segment long, total_length long, headers map<string,string>, block binary"
RECORDS = "record_id string, record_type string, url string, refers_to string, declared_digest string, payload_bytes long, payload binary, complete boolean"


def _slices(data: Column, size: int) -> Column:
    """Consecutive pieces of a binary column as an array, none for empty data."""
    starts = F.filter(F.sequence(F.lit(0), F.octet_length(data), F.lit(size)), lambda at: at < F.octet_length(data))
    return F.transform(starts, lambda at: F.substring(data, at + 1, F.lit(size)))


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field whose value is null is left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit("")) for name, value in fields])


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html``, plus continuations, as gzip archives.

    A null ``html`` is an empty payload. Of equal payloads of at least 100
    bytes the smallest ``page_id`` is the response; rows that repeat it are
    responses too, and rows without an id are revisits unless no row has one.
    Other columns are left out.
    """
    pages = pages.select(
        F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    shared = (
        pages.where(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1 and first is not null").drop("copies")
    )
    revisit = F.expr("first is not null and (page_id is null or page_id > first)")
    number = F.coalesce(F.col("page_id").cast("string"), F.lit(""))

    def identifier(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), page, F.lit(":"), "digest", F.lit(">"))

    chunks = F.transform(
        _slices(F.col("payload"), CHUNK_BYTES),
        lambda chunk: F.concat(F.hex(F.octet_length(chunk)), F.lit("\r\n"), chunk.cast("string"), F.lit("\r\n")),
    )
    http = F.when(revisit, F.concat(F.lit("Content-Length: "), F.octet_length("payload"), F.lit("\r\n\r\n"))).otherwise(
        F.concat(F.lit("Transfer-Encoding: chunked\r\n\r\n"), F.array_join(chunks, ""), F.lit("0\r\n\r\n"))
    )
    blocks = pages.join(shared, "digest", "left").select(
        identifier(number).alias("id"),
        F.when(revisit, identifier(F.col("first").cast("string"))).alias("refers_to"),
        F.regexp_replace("url", "[\\x00-\\x20]+", "%20").alias("url"),
        "digest",
        F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), http).cast("binary").alias("block"),
    )
    part, last = F.col("part"), F.col("at") == F.col("parts") - 1
    first_lines = _lines(
        ("WARC-Type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")),
        ("WARC-Record-ID", F.col("id")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Profile", F.when(F.col("refers_to").isNotNull(), REVISIT_PROFILE)),
        ("WARC-Refers-To", F.col("refers_to")),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("WARC-Segment-Number", F.when(F.col("parts") > 1, 1)),
    )
    later_lines = _lines(
        ("WARC-Type", F.lit("continuation")),
        ("WARC-Record-ID", F.concat(F.expr("left(id, length(id) - 1)"), F.lit(":"), F.col("at") + 1, F.lit(">"))),
        ("WARC-Segment-Origin-ID", F.col("id")),
        ("WARC-Segment-Number", F.col("at") + 1),
        ("WARC-Segment-Total-Length", F.when(last, F.col("length"))),
    )
    both = _lines(
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("Content-Length", F.octet_length(part)),
    )
    (
        blocks.withColumn("length", F.octet_length("block"))
        .withColumn("pieces", _slices(F.col("block"), segment_bytes)).drop("block")
        .withColumn("parts", F.size("pieces"))
        .select("*", F.posexplode("pieces").alias("at", "part"))
        .select(F.concat(
            F.lit("WARC/1.1\r\n"), F.when(F.col("at") == 0, first_lines).otherwise(later_lines), both, F.lit("\r\n"), part.cast("string")
        ))
        .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
    )


def cut_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, names in lower case, and block of each record of one archive.

    ``pieces`` are the archive split at ``RECORD_START``. A record at the end
    that the archive does not hold in full has a shorter block than it states.
    """
    mark, pieces = RECORD_START.encode(), iter(pieces)
    held = next(pieces, b"")
    while held.strip():
        end = held.find(b"\r\n\r\n")
        headers = dict(line.split(":", 1) for line in held[:max(end, 0)].decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
        headers = {name.strip().lower(): value.strip() for name, value in headers.items()}
        stop = end + 4 + int(headers.get("content-length", 0))
        if end < 0 or len(held) < stop:
            more, size = [held], len(held)
            for piece in pieces:
                more += [mark, piece]
                size += len(mark) + len(piece)
                if end < 0 or size >= stop:
                    break
            if len(more) > 1:
                held = b"".join(more)
                continue
        yield headers, held[end + 4:stop] if end >= 0 else b""
        held = held[stop:].lstrip(b"\r\n") if end >= 0 else b""
        if not held and (piece := next(pieces, None)) is not None:
            held = mark[4:] + piece


def http_payload(block: bytes) -> tuple[dict[str, str], bytes, bool]:
    """HTTP headers, the body without chunked framing, and whether that framing was complete."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = (line.split(":", 1) for line in head.decode("latin-1").split("\r\n")[1:] if ":" in line)
    headers = {name.strip().lower(): value.strip() for name, value in fields}
    if "chunked" not in headers.get("transfer-encoding", "").lower():
        return headers, body, True
    chunks, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            break
        if size == 0:
            return headers, b"".join(chunks), True
        chunks.append(body[end + 2:end + 2 + size])
        at = end + 2 + size + 2
    return headers, b"".join(chunks), False


def _record(headers: dict[str, str], block: bytes, complete: bool) -> dict:
    """A row of ``RECORDS``. A revisit has no payload of its own, only the stated length."""
    kind = headers.get("warc-type")
    if headers.get("content-type", "").startswith("application/http"):
        http, payload, framed = http_payload(block)
    else:
        http, payload, framed = {}, block, True
    stated = http.get("content-length", "")
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": kind,
        "url": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "declared_digest": headers.get("warc-payload-digest"),
        "payload_bytes": len(payload) if kind != "revisit" else int(stated) if stated.isdigit() else None,
        "payload": payload if kind != "revisit" else None,
        "complete": complete and framed,
    }


def _batches(rows: Iterator[dict], schema: pa.Schema, size_of: str) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[size_of] or b"") + 200
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "map<string,string>": pa.map_(pa.string(), pa.string())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])


def _archives(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[bytes]]:
    """The pieces of each archive in turn. Each must be read before the next."""
    rows = ((file.as_py(), piece.as_py()) for batch in batches for file, piece in zip(batch["file"], batch["piece"]))
    ahead = next(rows, None)
    while ahead:
        file = ahead[0]

        def pieces() -> Iterator[bytes]:
            nonlocal ahead
            while ahead and ahead[0] == file:
                piece = ahead[1]
                ahead = next(rows, None)
                yield piece

        yield pieces()


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        _record(headers, block, len(block) == int(headers.get("content-length", -1)))
        for archive in _archives(batches) for headers, block in cut_records(archive) if "warc-segment-number" not in headers
    )
    yield from _batches(rows, _arrow(RECORDS), "payload")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        {
            "record_id": headers.get("warc-segment-origin-id", headers.get("warc-record-id")),
            "segment": int(headers["warc-segment-number"]),
            "total_length": int(headers["warc-segment-total-length"]) if "warc-segment-total-length" in headers else None,
            "headers": list(headers.items()) if headers["warc-segment-number"] == "1" else None,
            "block": block,
        }
        for archive in _archives(batches) for headers, block in cut_records(archive) if "warc-segment-number" in headers
    )
    yield from _batches(rows, _arrow(SEGMENTS), "block")


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[dict]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                segments = row["segments"]
                block = b"".join(s["block"] for s in segments)
                total = max((s["total_length"] for s in segments if s["total_length"] is not None), default=None)
                in_order = [s["segment"] for s in segments] == list(range(1, len(segments) + 1))
                record = _record(dict(segments[0]["headers"] or []), block, in_order and total == len(block))
                for _ in range(segments[0]["copies"]):
                    yield record | {"record_id": row["record_id"]}

    yield from _batches(rows(), _arrow(RECORDS), "payload")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of gzip archives, continuations joined to the record that they continue.

    ``complete`` is false where segments are missing, lengths differ from the
    stated ones or the transfer framing breaks off; such a record holds what
    was found. Records written more than once come back as often.
    """
    pieces = spark.read.option("lineSep", RECORD_START).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece")
    )
    segments = pieces.mapInArrow(_segments, SEGMENTS)
    # Repeats of a segment are counted before the segments of a record come together.
    distinct = segments.groupBy("record_id", "segment").agg(
        F.max("total_length").alias("total_length"), F.first("headers").alias("headers"),
        F.first("block").alias("block"), F.count("*").alias("copies"),
    )
    grouped = distinct.groupBy("record_id").agg(
        F.array_sort(
            F.collect_list(F.struct("segment", "total_length", "headers", "block", "copies")),
            lambda a, b: (a["segment"] - b["segment"]).cast("int"),
        ).alias("segments")
    )
    return pieces.mapInArrow(_whole, RECORDS).union(grouped.mapInArrow(_joined, RECORDS))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all ``pages``, read the archives back, and list each page with its payload's length and digest."""
    path = new_work_dir(spark, "web-archive")
    write_archives(table(spark, tables_dir, "pages"), path)

    def page(identifier: str) -> Column:
        return F.regexp_extract(identifier, "^<urn:page:(-?[0-9]*):", 1).try_cast("bigint")

    return read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), F.expr("substring(declared_digest, 8)")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
        "complete",
    )
