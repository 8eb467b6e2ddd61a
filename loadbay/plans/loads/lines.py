"""Order line loads: an append-only version history, and current lines partitioned by ship month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.dates import timestamp_ntz_literal, truncate_to_month
from loadbay.functions.money import sum_or_zero
from loadbay.plans.current import LINE_KEY, current_lines
from loadbay.sinks.upsert import upsert
from loadbay.sinks.versioned import Partition, VersionedTable, is_in_partitions
from loadbay.sinks.workspace import new_scratch_path
from loadbay.sources.increments import extract_between, extract_since
from loadbay.sources.schemas import SCHEMAS
from loadbay.sources.tables import read_feed, read_table

_LINE_VERSIONS_SCHEMA = """
    version_id bigint, order_id bigint, line_no int, product_id bigint, quantity int,
    amount decimal(12,2), arrived_at timestamp_ntz, run_no int, run_mark timestamp_ntz
"""


def incremental_load_lines(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_dates: Sequence[date | None] = (date(2024, 3, 1), date(2024, 5, 1), None, None),
) -> DataFrame:
    """Incrementally load the line versions that arrived after the table's high-water mark.

    Each run reads the source as of the start of its date, or in full for ``None``. Runs are
    numbered by position in ``run_dates``; later calls continue from the last stored run number.
    """
    table = line_version_table(
        spark, target_dir or new_scratch_path(spark, "incremental-load")
    )
    lines = read_feed(spark, source_dir, "order_lines", since=table.mark)
    last_run_no = table.read().agg(F.max("run_no")).first()[0] if table.version else 0
    for position, run_date in enumerate(run_dates, start=1):
        run_no = max(position, last_run_no + 1)
        if append_new_lines(
            table, extract_between(lines, "arrived_at", None, run_date), run_no
        ):
            last_run_no = run_no
    return table.read()


def line_version_table(spark: SparkSession, target_dir: str) -> VersionedTable:
    """Return the table with one row per line version, tagged with the run that loaded it.

    Its high-water mark is the latest arrival time.
    """
    return VersionedTable(spark, f"{target_dir}/line_versions", _LINE_VERSIONS_SCHEMA)


def append_new_lines(table: VersionedTable, lines: DataFrame, run_no: int) -> bool:
    """Append the lines that arrived after the high-water mark and return whether there were any.

    Rows and mark are committed atomically, so an interrupted run cannot lose or duplicate rows.
    """
    new_lines, mark = extract_since(lines, "arrived_at", table.mark)
    if mark is None:
        return False
    with_run_metadata = new_lines.withColumns(
        {"run_no": F.lit(run_no), "run_mark": timestamp_ntz_literal(mark)}
    )
    table.append(with_run_metadata.select(*table.schema.names).distinct(), mark)
    return True


def replace_changed_months(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    late_from: date = date(2024, 6, 1),
) -> DataFrame:
    """Apply late lines and corrections by overwriting only the affected ship month partitions.

    Lines that arrived before ``late_from`` are loaded first. Returns each month's line counts
    before and after applying the late data, and whether its partition was replaced.
    """
    table = current_line_table(
        spark, target_dir or new_scratch_path(spark, "changed-months")
    )
    lines = read_table(spark, source_dir, "order_lines")
    upsert_line_versions(table, extract_between(lines, "arrived_at", None, late_from))
    before = table.read().withColumn("is_after", F.lit(False))
    replaced_partitions = upsert_line_versions(
        table, extract_between(lines, "arrived_at", late_from, None)
    )
    after = table.read().withColumn("is_after", F.lit(True))
    is_after = F.col("is_after")
    by_month = before.union(after).groupBy("ship_month")
    return by_month.agg(
        F.count_if(~is_after).alias("lines_before"),
        F.count_if(is_after).alias("lines_after"),
        sum_or_zero(F.when(is_after, F.col("amount"))).alias("amount_after"),
        is_in_partitions("ship_month", replaced_partitions).alias("replaced"),
    )


def current_line_table(spark: SparkSession, target_dir: str) -> VersionedTable:
    """Return the table of each line's latest version, partitioned by ship month."""
    schema = f"{SCHEMAS['order_lines']}, ship_month date"
    return VersionedTable(spark, f"{target_dir}/current_lines", schema, "ship_month")


def upsert_line_versions(table: VersionedTable, lines: DataFrame) -> set[Partition]:
    """Upsert lines, keeping the highest ``version_id`` of each, and return the changed partitions."""
    latest = current_lines(lines).withColumn(
        "ship_month", truncate_to_month("ship_date")
    )
    return upsert(table, latest, LINE_KEY, "version_id")
