"""Web archives: writing pages as WARC files and reading them back.

A page becomes an HTTP response in chunked framing.  A response longer than a
segment is cut up: the first record is followed by continuation records that name
it as their origin.  Segments may end up in different files; the reader groups them
by origin, orders them by segment number and compares the joined length with the
total that the last one states.  Pages with the same content are stored once, and
the others as revisits of that one.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.batches import ROWS_AT_A_TIME, append_columns
from shelfspark.llm.scratch import new_folder

END = b"\r\n"
SEGMENT_BYTES = 1 << 16
CHUNK_BYTES = 1 << 13
RECORDS_PER_FILE = 2_000
# The digest tells different contents under one page id apart; a page without an id has an empty one.
RECORD_ID = "<urn:page:{}:{}>"
RECORD_SCHEMA = ("record_id string, record_type string, refers_to string, payload_digest string, origin_id string, "
                 "segment_number int, total_length long, block binary")


def to_chunks(payload: bytes) -> bytes:
    """Chunked transfer framing."""
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def from_chunks(framed: bytes) -> bytes:
    """The payload of a chunked body; raises ``ValueError`` when the framing is broken."""
    parts, at = [], 0
    while True:
        line = framed.index(END, at)
        size = int(framed[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size
        if framed[at:at + 2] != END:
            raise ValueError("a chunk does not end where it should")
        parts.append(framed[line + 2:at])
        at += 2


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(page_id, url: str | None, html: str | None, digest: str, refers_to, date: str) -> list[bytes]:
    """The records of one page, without the blank lines that end a record."""
    named = "" if page_id is None else page_id
    about = {"WARC-Record-ID": RECORD_ID.format(named, digest), "WARC-Date": date,
             "WARC-Target-URI": " ".join((url or "").split()) or None,
             "Content-Type": "application/http;msgtype=response", "WARC-Payload-Digest": f"sha1:{digest}"}
    status = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    payload = (html or "").encode("utf-8")
    if refers_to is not None:
        same = {"WARC-Type": "revisit", "WARC-Refers-To": RECORD_ID.format(refers_to, digest),
                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        return [_record(same | about, f"{status}Content-Length: {len(payload)}\r\n\r\n".encode())]
    block = f"{status}Transfer-Encoding: chunked\r\n\r\n".encode() + to_chunks(payload)
    if len(block) <= SEGMENT_BYTES:
        return [_record({"WARC-Type": "response"} | about, block)]
    pieces = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    made = [_record({"WARC-Type": "response", "WARC-Segment-Number": 1} | about, pieces[0])]
    for number, piece in enumerate(pieces[1:], 2):
        made.append(_record({
            "WARC-Type": "continuation", "WARC-Record-ID": RECORD_ID.format(named, f"{digest}:{number}"), "WARC-Date": date,
            "WARC-Segment-Number": number, "WARC-Segment-Origin-ID": about["WARC-Record-ID"],
            "WARC-Segment-Total-Length": len(block) if number == len(pieces) else None}, piece))
    return made


def write_archives(pages: DataFrame, path: str, revisit_from: int = 1000, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as compressed WARC files into a new folder.

    Of pages with equal content of ``revisit_from`` bytes or more the one with the
    largest id is stored and the others refer to it.  Null content is empty.  Pages that
    share an id or have none are stored like any other; those without one never refer.
    """
    pages = pages.select("page_id", "url", "html").withColumn("digest", F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    stored = (pages.where(F.octet_length("html") >= revisit_from).groupBy("digest")
              .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    pages = (pages.join(stored, "digest", "left")
             .select("page_id", "url", "html", "digest",
                     F.when(F.col("stored_id") != F.col("page_id"), F.col("stored_id")).alias("refers_to")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
                rows = zip(*(c.to_pylist() for c in batch.slice(at, ROWS_AT_A_TIME).columns))
                yield pa.RecordBatch.from_arrays([pa.array([r for row in rows for r in page_records(*row, date)],
                                                           pa.binary())], ["record"])

    # A record and the two line ends after it are just what the text writer puts out for a row.
    (pages.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of one open archive, as ``RECORD_SCHEMA`` has them."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a record: {line[:40]!r}")
        headers = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.strip().lower()] = value.strip()
        get = headers.get
        number, total = get("warc-segment-number"), get("warc-segment-total-length")
        yield (get("warc-record-id"), get("warc-type"), get("warc-refers-to"), get("warc-payload-digest"),
               get("warc-segment-origin-id"), number and int(number), total and int(total),
               archive.read(int(headers["content-length"])))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the ``.gz`` archives in a folder, segments still apart."""
    types = [pa.string()] * 5 + [pa.int32(), pa.int64(), pa.binary()]
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                records, part = parse_records(gzip.open(io.BytesIO(content.as_py()))), []
                for record in records:
                    part.append(record)
                    if len(part) == ROWS_AT_A_TIME:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)
                        part = []
                if part:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(run, RECORD_SCHEMA)


def join_segments(records: DataFrame) -> DataFrame:
    """Records with their segments put together, and ``complete``: whether nothing is missing.

    A response is complete when its segments are numbered without a gap and their
    length is the total that the last one states.  A page stored several times under one
    record id has a row for each first segment.
    """
    whole = (records.where("segment_number IS NULL")
             .select("record_id", "record_type", "refers_to", "payload_digest", "block", F.lit(True).alias("complete")))
    parts = (records.where("segment_number IS NOT NULL").withColumn("origin", F.coalesce("origin_id", "record_id"))
             .groupBy("origin").agg(
                 F.array_sort(F.collect_set(F.struct("segment_number", "block"))).alias("segments"),
                 F.max("total_length").alias("total"), F.max("segment_number").alias("last"),
                 F.greatest(F.count_if(F.col("segment_number") == 1), F.lit(1)).cast("int").alias("copies"),
                 *[F.max(F.when(F.col("segment_number") == 1, F.col(c))).alias(c)
                   for c in ("record_type", "refers_to", "payload_digest")]))

    def start():
        return lambda segments: [[b"".join(s["block"] for s in row) for row in segments]]

    joined = append_columns(parts, ["segments"], "block binary", start)
    complete = (F.size("segments") == F.col("last")) & (F.octet_length("block") == F.col("total"))
    joined = joined.select(F.col("origin").alias("record_id"), "record_type", "refers_to", "payload_digest", "block",
                           F.coalesce(complete, F.lit(False)).alias("complete"), "copies")
    return whole.unionByName(joined.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copy", "copies"))


def payload_of(block: bytes) -> tuple[int, bytes | None]:
    """Length and bytes of an HTTP message's body; a message without its body only has the stated length."""
    head, _, body = block.partition(b"\r\n\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(END)[1:])}
    if headers.get(b"transfer-encoding", b"").lower() == b"chunked":
        body = from_chunks(body)
    elif int(headers.get(b"content-length", len(body))) != len(body):
        return int(headers[b"content-length"]), None
    return len(body), body


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every stored page: its record, the length and bytes of its payload, and whether it is complete.

    Revisits and incomplete responses have null payloads.
    """
    records = join_segments(read_records(spark, path))

    def start():
        def read(blocks, complete):
            found = [payload_of(b) if ok else (None, None) for b, ok in zip(blocks, complete)]
            return [[n for n, _ in found], [p for _, p in found]]
        return read

    return append_columns(records, ["block", "complete"], "payload_bytes long, payload binary", start).drop("block")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive every page in the shared folder, read the archives and tell how each page was stored."""
    path = new_folder(pages, "archives")
    write_archives(pages, path)
    page = lambda c: F.regexp_extract(c, "^<urn:page:(.*):[0-9a-f]{40}>$", 1).try_cast("long")
    revisit = F.col("record_type") == "revisit"
    return (read_archives(pages.sparkSession, path)
            .select(page("record_id").alias("page_id"), "payload_bytes",
                    # A revisit's payload lies with the page it refers to, and its record names the digest.
                    F.when(revisit, F.regexp_replace("payload_digest", "^sha1:", "")).otherwise(F.sha1("payload"))
                    .alias("payload_digest"), "record_type", page("refers_to").alias("refers_to")))
