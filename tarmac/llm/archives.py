"""Web archives (WARC): write captured pages as records, and assemble captures from records.

A capture is a transaction of three records: the request, the response (or a revisit, which
stands for a payload that another response already holds) and metadata.  The request and the
metadata name the response as concurrent to them; reading joins them through those identifiers,
so the records of one capture may lie anywhere in the archives.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

RECORD_START = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Payloads of at least this many bytes are stored once.
MIN_REVISIT_BYTES = 0
RECORD_COLUMNS = ("record_id string, record_type string, concurrent_to string, target_uri string, date string, "
                  "declared_digest string, http string, payload binary")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a payload in upper-case base32: five hexadecimal digits make four letters."""
    digits = F.upper(F.sha1(payload))
    groups = F.transform(F.sequence(F.lit(0), F.lit(7)),
                         lambda i: F.conv(F.substring(digits, i * 5 + 1, F.lit(5)), 16, 10).cast("int"))
    letters = F.transform(groups, lambda g: F.concat(*(
        F.substring(F.lit(BASE32), F.shiftright(g, by).bitwiseAND(31) + 1, F.lit(1)) for by in (15, 10, 5, 0))))
    return F.array_join(letters, "")


def _record(kind: Column | str, record_id: Column, content_type: str, block: Column, **headers: Column) -> Column:
    """One record as text; headers with a null value are left out."""
    lines = [F.lit(f"{RECORD_START}WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind,
             F.lit("\r\nWARC-Record-ID: "), record_id]
    for name, value in headers.items():
        lines.append(F.coalesce(F.concat(F.lit(f"\r\nWARC-{name.replace('_', '-')}: "), value), F.lit("")))
    return F.concat(*lines, F.lit(f"\r\nContent-Type: {content_type}\r\nContent-Length: "),
                    F.octet_length(block).cast("string"), F.lit(RECORD_END), block)


def write_archives(pages: DataFrame, path: str, captured_at: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write a capture of every row of ``pages`` (page_id, url, html) below ``path``.

    A null html is an empty payload.  Of pages with equal payloads the one with the smallest
    page_id is the response and the others revisit it; rows that repeat that page_id are
    responses too, and rows without a page_id never stand for others.  Payloads below
    ``min_revisit_bytes`` are always responses.
    """
    # Line breaks would end a header early.
    uri = F.regexp_replace("url", "[\r\n]+", " ")
    captured = (pages.select("page_id", uri.alias("uri"), F.coalesce("html", F.lit("")).alias("payload"))
                .withColumn("size", F.octet_length("payload")).withColumn("digest", base32_sha1(F.col("payload"))))
    first = (captured.where((F.col("size") >= min_revisit_bytes) & F.col("page_id").isNotNull()).groupBy("digest")
             .agg(F.min(F.struct("page_id", "uri")).alias("first")))
    again = F.col("first").isNotNull() & ~F.col("first.page_id").eqNullSafe(F.col("page_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(RECORD_END))
    urn = lambda: F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))
    digest = F.concat(F.lit("sha1:"), F.col("digest"))
    date = F.lit(captured_at)
    rows = (captured.join(first, "digest", "left").withColumn("again", again)
            .withColumns({"response_id": urn(), "request_id": urn(), "metadata_id": urn()}))
    response = _record(F.when(F.col("again"), "revisit").otherwise("response"), F.col("response_id"),
                       "application/http; msgtype=response",
                       F.when(F.col("again"), http).otherwise(F.concat(http, "payload")),
                       Date=date, Target_URI=F.col("uri"), Payload_Digest=digest,
                       Profile=F.when(F.col("again"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                       Refers_To_Target_URI=F.when(F.col("again"), F.col("first.uri")))
    request = _record("request", F.col("request_id"), "application/http; msgtype=request",
                      F.concat(F.lit("GET "), F.coalesce("uri", F.lit("/")), F.lit(" HTTP/1.1" + RECORD_END)),
                      Date=date, Target_URI=F.col("uri"), Concurrent_To=F.col("response_id"))
    about = F.concat(F.lit("page: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n"),
                     F.when(F.col("again"), F.concat(F.lit("same-as-page: "), F.col("first.page_id").cast("string"),
                                                     F.lit("\r\n"))).otherwise(""))
    metadata = _record("metadata", F.col("metadata_id"), "application/warc-fields", about,
                       Date=date, Target_URI=F.col("uri"), Concurrent_To=F.col("response_id"))
    (rows.select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path))


def _parse(kinds: frozenset[str]):
    """Parser of record texts for ``mapInPandas``; it returns the records of ``kinds``."""
    start = RECORD_START.encode()

    def record(text: bytes):
        head, _, rest = text.partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n") if b": " in line)
        fields = {k.lower(): v.decode("utf-8", "replace") for k, v in fields.items()}
        return fields, rest, int(fields.get(b"content-length", 0))

    def row(fields: dict, block: bytes):
        http, payload = "", block
        if fields.get(b"content-type", "").startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
            http = head.decode("utf-8", "replace")
        return (fields.get(b"warc-record-id"), fields.get(b"warc-type"), fields.get(b"warc-concurrent-to"),
                fields.get(b"warc-target-uri"), fields.get(b"warc-date"), fields.get(b"warc-payload-digest"),
                http, payload)

    def run(batches):
        columns = [c.split()[0] for c in RECORD_COLUMNS.split(", ")]
        held = None  # [file, fields, block so far, its full length]
        for batch in batches:
            rows = []
            for file, text in zip(batch["file"], batch["value"]):
                if held and held[0] == file and len(held[2]) < held[3]:
                    # The block has the start of a record in its own text, and was cut there.
                    held[2] += start + text
                    continue
                if held and held[1].get(b"warc-type") in kinds:
                    rows.append(row(held[1], held[2][:held[3]]))
                held = [file, *record(text)]
            yield pd.DataFrame(rows, columns=columns)
        if held and held[1].get(b"warc-type") in kinds:
            yield pd.DataFrame([row(held[1], held[2][:held[3]])], columns=columns)

    return run


def read_records(spark: SparkSession, path: str, *kinds: str) -> DataFrame:
    """The archives' records of the given types, one row each, read one record at a time.

    A record that was cut off at the end of its file comes with what there is of it.
    """
    text = spark.read.option("lineSep", RECORD_START).text(path)
    return (text.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value"))
            .mapInPandas(_parse(frozenset(kinds)), RECORD_COLUMNS))


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One nested row per capture: the structs ``response``, ``request`` and ``metadata``.

    Request or metadata are null where the archives lack them; of several, the one with the
    smallest record id counts.  Records that name no response in the archives are left out.
    ``response.payload_digest`` and ``payload_bytes`` describe the full payload; for a revisit,
    whose own payload is empty, they come from its headers.

    The archives are read once.  A response joins the others under its own id, which they name as
    concurrent to them, so all records of a capture meet in one shuffle.
    """
    stored, kind = F.col("record_type") == "response", F.col("record_type")
    said = F.regexp_extract("http", r"(?i)\r\nContent-Length: (\d+)", 1).try_cast("long")
    digest = F.when(stored, base32_sha1(F.col("payload"))).otherwise(F.regexp_replace("declared_digest", "^sha1:", ""))
    size = F.when(stored, F.octet_length("payload").cast("long")).otherwise(said)
    is_response = kind.isin("response", "revisit")
    about = F.struct("record_id", "record_type", "target_uri", "date", "http", digest.alias("payload_digest"),
                     size.alias("payload_bytes"))
    beside = F.struct("record_id", "target_uri", "date", "http", F.col("payload").cast("string").alias("fields"))
    records = (read_records(spark, path, "response", "revisit", "request", "metadata")
               .select(F.when(is_response, F.col("record_id")).otherwise(F.col("concurrent_to")).alias("capture"),
                       F.when(is_response, about).alias("about"), F.when(is_response, F.col("payload")).alias("payload"),
                       *(F.when(kind == k, beside).alias(k) for k in ("request", "metadata")))
               .where("capture is not null"))
    return (records.groupBy("capture").agg(F.min("about").alias("about"), F.min("request").alias("request"),
                                           F.min("metadata").alias("metadata"),
                                           F.first("payload", ignorenulls=True).alias("payload"))
            .where("about is not null")
            .select(F.struct("about.*", "payload").alias("response"), "request", "metadata"))


def metadata_field(name: str) -> Column:
    """A field of a capture's metadata record; null where it is missing or empty."""
    return F.get(F.regexp_extract_all("metadata.fields", F.lit(rf"(?m)^{name}: (.+?)\r?$"), F.lit(1)), 0)
