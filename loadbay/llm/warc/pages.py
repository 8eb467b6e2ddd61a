"""Conversion of web pages to WARC records, with payload deduplication."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.operators.joins import fits_broadcast, join_dimension
from loadbay.sinks.workspace import materialise

RESPONSE, REVISIT = "response", "revisit"
PAGE_ID_HEADER = "X-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
# The base32 alphabets used by Spark and by RFC 4648.
SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def pages_to_records(
    pages: DataFrame, min_revisit_bytes: int = 0, captured_at: datetime | None = None
) -> DataFrame:
    """Convert each row of ``page_id``, ``url`` and ``html`` to exactly one ``write_warc`` record.

    Among identical payloads of at least ``min_revisit_bytes``, the page with the largest id, then
    url, becomes a response, and the others become revisits that refer to it and have no payload.
    A null ``html`` is treated as empty, a null ``url`` as ``about:blank``, and null ids sort first.
    Duplicate rows produce duplicate records. The pages are shuffled only if there are too many
    duplicate payloads to broadcast their digests.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    page = F.struct("page_id", F.coalesce("url", F.lit("about:blank")).alias("url"))
    # Deduplicate on SHA-256, because the SHA-1 digest stored in the records has known collisions.
    hashed = pages.select(page.alias("page"), payload.alias("payload"))
    hashed = hashed.withColumn("content", F.sha2("payload", 256))
    originals = (
        hashed.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .select("content", "original.*")
    )
    originals = materialise(originals, "originals")
    can_broadcast = fits_broadcast(originals)
    originals = originals.select(
        "content", F.struct("page_id", "url").alias("original")
    )
    joined = join_dimension(
        hashed, F.broadcast(originals) if can_broadcast else originals, ["content"]
    )

    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    date = F.lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}")
    is_revisit = F.coalesce(F.col("original") != F.col("page"), F.lit(False))
    other_headers = {
        PAGE_ID_HEADER: F.col("page.page_id").cast("string"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
    }
    return joined.select(
        F.when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        _record_id("page", date).alias("record_id"),
        date.alias("date"),
        F.col("page.url").alias("target_uri"),
        F.concat(F.lit("sha1:"), sha1_base32(F.col("payload"))).alias("payload_digest"),
        F.when(is_revisit, _record_id("original", date)).alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(
            F.lit(list(other_headers)), F.array(*other_headers.values())
        ).alias("other_headers"),
        F.format_string(HTTP_HEADERS, F.length("payload")).alias("http_headers"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def extract_page_id() -> Column:
    """Extract the page id that ``pages_to_records`` stored in a record's ``other_headers``."""
    return F.col("other_headers")[PAGE_ID_HEADER.lower()].try_cast("bigint")


def sha1_base32(payload: Column) -> Column:
    """Return the SHA-1 digest in the uppercase base32 encoding that web archives use."""

    def hex_to_base32(hex_chunk: Column) -> Column:
        return F.lpad(F.conv(hex_chunk, 16, 32), 8, "0")

    chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    return F.translate(
        F.array_join(F.transform(chunks, hex_to_base32), ""),
        SPARK_DIGITS,
        BASE32_DIGITS,
    )


def _record_id(page_col: str, date: Column) -> Column:
    """Build a name-based UUID, so that record ids are stable across task retries."""
    digest = F.md5(F.concat(F.to_json(page_col), "content", date))
    pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return F.regexp_replace(digest, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
