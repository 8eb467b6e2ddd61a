"""Ingestion and audit of legacy order CSV files: a header, records and a ``#COUNT,n`` trailer."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.parsing import parse_id, parse_iso_date, parse_money
from loadbay.operators.joins import join_dimension
from loadbay.operators.ordered import build_ordered_groups, row_number
from loadbay.sinks.outputs import export_text_lines, load_with_quarantine
from loadbay.sinks.workspace import new_scratch_path
from loadbay.sources.lines import CsvField, is_record, read_delimited
from loadbay.sources.tables import read_table

ORDER_FIELDS = (
    CsvField("order_id", parse_id, reason="id"),
    CsvField("customer_id", parse_id, reason="id", may_be_empty=True),
    CsvField("status"),
    CsvField("total", partial(parse_money, cents_required=True), reason="total"),
    CsvField("order_date", parse_iso_date, reason="date"),
    CsvField("priority"),
    CsvField("note"),
)
HEADER_AND_COMMENT_PREFIXES = ("order_id,", "#")
TRAILER_PREFIX = "#COUNT,"


def ingest_order_csv(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load exported order records into a typed table, and quarantine the malformed ones.

    The raw lines in ``order_export`` are written out as text files and then ingested through
    ``load_order_files`` like any other delivery.
    """
    target_dir = target_dir or new_scratch_path(spark, "order-files")
    raw_lines = read_table(spark, source_dir, "order_export")
    export_text_lines(raw_lines, "raw_line", f"{target_dir}/order_files")
    return load_order_files(
        spark, f"{target_dir}/order_files", f"{target_dir}/exported_orders"
    )


def load_order_files(spark: SparkSession, files: str, table_dir: str) -> DataFrame:
    """Overwrite the table and its quarantine from ``files``; return loaded and rejected rows."""
    records = read_delimited(spark, files, ORDER_FIELDS, HEADER_AND_COMMENT_PREFIXES)
    loaded, rejected = load_with_quarantine(
        records, F.isnotnull("reject_reason"), table_dir
    )
    return loaded.unionByName(rejected)


def audit_order_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check whether each delivered file is complete and whether it duplicates another.

    ``verdict`` is ``copy`` if a file whose name sorts earlier has the same lines in the same order.
    Otherwise it is ``no_trailer``, ``count_mismatch`` or ``ok``, based on the last trailer's count.
    """
    return audit_files(read_table(spark, source_dir, "order_export")).drop(
        "fingerprint"
    )


def audit_files(raw_lines: DataFrame) -> DataFrame:
    """Audit and ``fingerprint`` the files in ``raw_lines``, shuffling hashes instead of text."""
    line = F.col("raw_line")
    trailer_count = parse_id(F.substr(line, F.lit(len(TRAILER_PREFIX) + 1)))
    lines = raw_lines.select(
        "file_name",
        "line_id",
        is_record(line, HEADER_AND_COMMENT_PREFIXES).alias("is_record"),
        F.when(line.startswith(TRAILER_PREFIX), trailer_count).alias("stated"),
        F.unhex(F.sha2(line, 256)).alias("digest"),
    )
    numbered = (
        build_ordered_groups(lines, ["file_name"], ["line_id"])
        .scan(line_no=row_number())
        .rows
    )
    file_stats = numbered.groupBy("file_name").agg(
        F.count_if("is_record").alias("record_count"),
        F.max_by("stated", F.when(F.isnotnull("stated"), F.col("line_id"))).alias(
            "declared_count"
        ),
        _sequence_fingerprint(F.col("line_no"), F.col("digest")).alias("fingerprint"),
    )
    file_summary = F.struct("file_name", "record_count", "declared_count")
    originals = file_stats.groupBy("fingerprint").agg(
        F.min(file_summary).alias("original")
    )
    verdict = (
        F.when(F.isnotnull("copy_of"), "copy")
        .when(F.isnull("declared_count"), "no_trailer")
        .when(F.col("declared_count") != F.col("record_count"), "count_mismatch")
        .otherwise("ok")
    )
    return (
        join_dimension(file_stats, originals, ["fingerprint"])
        .withColumn("copy_of", F.nullif("original.file_name", "file_name"))
        .withColumn("verdict", verdict)
        .drop("original")
    )


def _sequence_fingerprint(line_no: Column, digest: Column) -> Column:
    """Sum 180-bit hashes of each line's digest and position, independent of aggregation order."""
    positional_hash = F.sha2(
        F.concat(digest, line_no.cast("string").cast("binary")), 256
    )
    chunks = [
        F.conv(F.substring(positional_hash, start, 15), 16, 10) for start in (1, 16, 31)
    ]
    return F.array(
        *[F.sum(chunk.cast("bigint").cast("decimal(28,0)")) for chunk in chunks]
    )
