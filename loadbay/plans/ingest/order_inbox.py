"""Incremental ingestion of order files from an inbox, with a ledger of processed files."""

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.money import sum_or_zero
from loadbay.operators.joins import join_dimension
from loadbay.plans.ingest.order_files import (
    HEADER_AND_COMMENT_PREFIXES,
    ORDER_FIELDS,
    audit_files,
)
from loadbay.sinks.folders import Folder
from loadbay.sinks.versioned import VersionedTable
from loadbay.sinks.workspace import materialise
from loadbay.sources.lines import parse_delimited_lines

LOADED = "loaded"

_LEDGER_SCHEMA = """
    file_name string, run_no int, record_count bigint, verdict string, rows_loaded bigint,
    rows_rejected bigint, total decimal(38,2), fingerprint array<decimal(38,0)>
"""
_ORDERS_SCHEMA = """
    file_name string, order_id bigint, customer_id bigint, status string, total decimal(12,2),
    order_date date, priority string, note string
"""
_QUARANTINE_SCHEMA = "file_name string, reject_reason string, rejected_line string"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def load_order_inbox(
    spark: SparkSession, inbox_dir: str, target_dir: str, run_no: int | None = None
) -> DataFrame:
    """Append records from new, complete inbox files and return the ledger of all processed files.

    A file is skipped with the verdict ``copy`` (duplicate of an earlier file), ``no_trailer`` or
    ``count_mismatch``. Runs are numbered from 1 unless the scheduler passes a higher ``run_no``.
    A run with no new files is a no-op.
    """
    inbox = OrderInbox(spark, inbox_dir, target_dir)
    inbox.finish_run()
    inbox.begin_run(run_no)
    inbox.finish_run()
    return inbox.ledger.read().drop("fingerprint")


class OrderInbox:
    """Restartable loader for the orders, quarantine and ledger tables.

    Each run writes a file manifest first, then commits each table with the run number as its mark.
    An interrupted run resumes from its manifest, so every file is loaded in full exactly once.
    """

    def __init__(self, spark: SparkSession, inbox_dir: str, target_dir: str):
        self.spark = spark
        self.inbox = Folder(spark, inbox_dir)
        base_dir = f"{target_dir}/order_inbox"
        self.runs = Folder(spark, f"{base_dir}/runs")
        self.orders = VersionedTable(spark, f"{base_dir}/orders", _ORDERS_SCHEMA)
        self.quarantine = VersionedTable(
            spark, f"{base_dir}/quarantine", _QUARANTINE_SCHEMA
        )
        self.ledger = VersionedTable(spark, f"{base_dir}/ledger", _LEDGER_SCHEMA)

    def begin_run(self, run_no: int | None) -> None:
        """Write a run manifest listing the files not yet in the ledger, if there are any."""
        new_files = self._listed(self.inbox.names()).join(
            self.ledger.read(), "file_name", "left_anti"
        )
        if file_names := sorted(row.file_name for row in new_files.collect()):
            run_no = max(run_no or 0, (self.ledger.mark or 0) + 1)
            self.runs.publish_record(
                f"{run_no:010d}.json", {"run_no": run_no, "files": file_names}
            )

    def finish_run(self) -> None:
        """Complete any pending writes for the latest run manifest."""
        manifest_names = self.runs.names()
        manifest = self.runs.read_record(manifest_names[-1]) if manifest_names else None
        if manifest is None or self.ledger.has_reached(run_no := manifest["run_no"]):
            return
        lines = materialise(self._numbered_lines(manifest["files"]), "inbox-lines")
        files = materialise(self._judged(manifest["files"], lines), "inbox-files")
        valid_files = files.filter(F.col("verdict") == LOADED).select("file_name")
        lines_to_parse = join_dimension(
            lines, valid_files, ["file_name"], "inner"
        ).withColumnRenamed("raw_line", "value")
        records = parse_delimited_lines(
            lines_to_parse, ORDER_FIELDS, HEADER_AND_COMMENT_PREFIXES, ["file_name"]
        )
        records = materialise(records, "inbox-records")
        is_valid = F.isnull("reject_reason")
        for table, condition in ((self.orders, is_valid), (self.quarantine, ~is_valid)):
            if not table.has_reached(run_no):
                table.append(records.filter(condition), mark=run_no)
        file_stats = records.groupBy("file_name").agg(
            F.count_if(is_valid).alias("rows_loaded"),
            F.count_if(~is_valid).alias("rows_rejected"),
            sum_or_zero("total").alias("total"),
        )
        entries = files.join(file_stats, "file_name", "left").fillna(0)
        self.ledger.append(entries.withColumn("run_no", F.lit(run_no)), mark=run_no)

    def _numbered_lines(self, file_names: list[str]) -> DataFrame:
        """Read the files' lines with a sortable ``line_id``.

        Large files are split into blocks, and Spark's IDs only follow line order within a block.
        """
        paths = [
            _GLOB_CHARACTER.sub(r"\\\g<0>", f"{self.inbox.path}/{name}")
            for name in file_names
        ]
        # Spark returns a URI-encoded name. Escape "+" so it is not decoded as a space.
        file_name = F.url_decode(
            F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
        )
        line_id = F.struct(
            "_metadata.file_block_start", F.monotonically_increasing_id().alias("row")
        )
        return self.spark.read.text(paths).select(
            file_name.alias("file_name"),
            line_id.alias("line_id"),
            F.col("value").alias("raw_line"),
        )

    def _judged(self, file_names: list[str], lines: DataFrame) -> DataFrame:
        """Return each file with its validation verdict. Empty files get ``no_trailer``."""
        known_fingerprints = (
            self.ledger.read()
            .select("fingerprint", F.lit(True).alias("is_known"))
            .distinct()
        )
        audited = self._listed(file_names).join(audit_files(lines), "file_name", "left")
        verdict = (
            F.when(F.col("is_known"), "copy")
            .when(F.col("verdict") == "ok", LOADED)
            .otherwise(F.coalesce("verdict", F.lit("no_trailer")))
        )
        return join_dimension(audited, known_fingerprints, ["fingerprint"]).withColumn(
            "verdict", verdict
        )

    def _listed(self, file_names: list[str]) -> DataFrame:
        return self.spark.createDataFrame(
            pa.table({"file_name": pa.array(file_names, pa.string())})
        )
