"""Customer dimension loads: SCD Type 1 (latest values) and SCD Type 2 (history)."""

import itertools
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.money import null_to_zero
from loadbay.operators.reshape import union_by_name
from loadbay.operators.snapshots import merge_periods, with_next_snapshot
from loadbay.plans.current import deduplicate_customer_snapshots
from loadbay.sinks.versioned import VersionedTable, partitions_in
from loadbay.sinks.workspace import new_scratch_path
from loadbay.sources.increments import batches_since, extract_between
from loadbay.sources.tables import read_table

SCD1_COLUMNS = ("name", "email", "country_code", "segment")
SCD2_COLUMNS = ("segment", "country_code")

_PERIOD_COLUMNS = ("customer_id", *SCD2_COLUMNS, "valid_from", "valid_to")
_DIMENSION_SCHEMA = """
    customer_id bigint, name string, email string, country_code string, segment string,
    first_seen date, last_seen date, is_active boolean, row_id bigint
"""
_HISTORY_SCHEMA = """
    customer_id bigint, version_no int, segment string, country_code string, valid_from date,
    valid_to date, is_current boolean
"""


def upsert_customer_dimension(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cuts: Sequence[date] = (date(2024, 4, 1),),
) -> DataFrame:
    """Upsert each customer's latest values, marking those absent from the last extract inactive."""
    table = dimension_table(
        spark, target_dir or new_scratch_path(spark, "customer-dimension")
    )
    snapshots = read_table(spark, source_dir, "customer_snapshots")
    for extracts, mark in batches_since(snapshots, "snapshot_date", table.mark, cuts):
        upsert_extracts(table, extracts, mark)
    return table.read().drop("row_id")


def dimension_table(spark: SparkSession, target_dir: str) -> VersionedTable:
    """Return the SCD Type 1 table, with one row per customer ever seen.

    ``row_id`` identifies the extract row that supplied the values.
    """
    return VersionedTable(spark, f"{target_dir}/customer_dimension", _DIMENSION_SCHEMA)


def upsert_extracts(
    table: VersionedTable, extracts: DataFrame, last_extract_date: str
) -> None:
    """Idempotently upsert extracts up to ``last_extract_date``, the latest date seen so far.

    A full extract updates every customer's ``last_seen``, so the whole table is overwritten.
    """
    seen_columns = dict.fromkeys(["first_seen", "last_seen"], F.col("snapshot_date"))
    existing = table.read().drop("is_active")
    combined = existing.union(
        extracts.withColumns(seen_columns).select(*existing.columns)
    )
    latest_record = F.max(F.struct("last_seen", "row_id", *SCD1_COLUMNS))
    dimension = (
        combined.groupBy("customer_id")
        .agg(F.min("first_seen").alias("first_seen"), latest_record.alias("newest"))
        .select("customer_id", "first_seen", "newest.*")
    )
    is_active = F.col("last_seen") == date.fromisoformat(last_extract_date)
    table.overwrite(
        dimension.withColumn("is_active", is_active), mark=last_extract_date
    )


def load_customer_history(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cuts: Sequence[date] = (date(2024, 4, 1),),
) -> DataFrame:
    """Load the SCD Type 2 history of each customer's segment and country.

    ``valid_to`` is exclusive: the date of the first extract where the customer differs or is absent.
    """
    table = history_table(
        spark, target_dir or new_scratch_path(spark, "customer-history")
    )
    snapshots = read_table(spark, source_dir, "customer_snapshots")
    for extracts, mark in batches_since(snapshots, "snapshot_date", table.mark, cuts):
        extend_history(table, extracts, mark)
    return table.read()


def history_table(spark: SparkSession, target_dir: str) -> VersionedTable:
    """Return the SCD Type 2 table, partitioned by ``is_current``.

    Its high-water mark is the last extract date.
    """
    return VersionedTable(
        spark, f"{target_dir}/customer_history", _HISTORY_SCHEMA, "is_current"
    )


def extend_history(
    table: VersionedTable, extracts: DataFrame, last_extract_date: str
) -> None:
    """Close and insert versions for extracts after the table's mark, up to ``last_extract_date``.

    Previously closed versions are never rewritten.
    """
    first_extract_date = extracts.select(F.min("snapshot_date")).scalar()
    current_periods = (
        table.read().filter("is_current").withColumn("valid_to", first_extract_date)
    )
    new_periods = with_next_snapshot(
        deduplicate_customer_snapshots(extracts), extracts, "snapshot_date"
    ).withColumnsRenamed({"snapshot_date": "valid_from", "next_snapshot": "valid_to"})
    periods = current_periods.select(*_PERIOD_COLUMNS).union(
        new_periods.select(*_PERIOD_COLUMNS)
    )
    closed_counts = (
        table.read().filter(~F.col("is_current")).groupBy("customer_id").count()
    )
    versions = (
        merge_periods(periods, "customer_id", SCD2_COLUMNS)
        .join(closed_counts, "customer_id", "left")
        .withColumn("version_no", F.col("version_no") + null_to_zero("count"))
        .withColumn("is_current", F.isnull("valid_to"))
    )
    table.replace_partitions(versions, ["true"], mark=last_extract_date)


def restate_customer_history(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    extract_date: date = date(2024, 3, 1),
) -> DataFrame:
    """Backfill a late-arriving or corrected extract into the existing history.

    Any other new extracts are loaded first. The result matches loading all extracts in date order.
    """
    table = history_table(
        spark, target_dir or new_scratch_path(spark, "customer-history")
    )
    snapshots = read_table(spark, source_dir, "customer_snapshots")
    other_snapshots = snapshots.filter(F.col("snapshot_date") != extract_date)
    for extracts, mark in batches_since(other_snapshots, "snapshot_date", table.mark):
        extend_history(table, extracts, mark)
    if str(extract_date) in _get_snapshot_dates(snapshots):
        history = rebuild_history_periods(table.read(), snapshots, [str(extract_date)])
        table.overwrite(history, mark=max(table.mark or "", str(extract_date)))
    return table.read()


def apply_late_extracts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cuts: Sequence[date] = (date(2024, 6, 1),),
) -> DataFrame:
    """Apply late-arriving extracts so the history reflects the latest extract for each date.

    An extract in ``customer_late_extracts`` supersedes the monthly extract and any earlier arrivals
    for the same date. Only the periods for dates with a new revision are rebuilt.
    """
    path = f"{target_dir or new_scratch_path(spark, 'customer-history')}/corrected_customer_history"
    table = VersionedTable(spark, path, _HISTORY_SCHEMA)
    monthly = read_table(spark, source_dir, "customer_snapshots")
    late = read_table(spark, source_dir, "customer_late_extracts")
    # A revision is a date plus an arrival time. Monthly extracts have no arrival time and sort first.
    snapshot_date = F.col("snapshot_date")
    revision = F.concat_ws(" ", "snapshot_date", "arrived_at")
    for cutoff in (*sorted(cuts), None):
        visible_extracts = [
            extract_between(monthly, "snapshot_date", None, cutoff),
            extract_between(late, "arrived_at", None, cutoff),
        ]
        latest_revisions = (
            union_by_name(visible_extracts)
            .groupBy(snapshot_date.cast("string"))
            .agg(F.max(revision))
            .collect()
        )
        applied = table.mark or {}
        if new_revisions := {
            day: rev for day, rev in latest_revisions if rev > applied.get(day, "")
        }:
            revisions = applied | new_revisions
            effective_snapshots = union_by_name([monthly, late]).filter(
                revision.isin(*revisions.values())
            )
            table.overwrite(
                rebuild_history_periods(
                    table.read(), effective_snapshots, list(new_revisions)
                ),
                mark=revisions,
            )
    return table.read()


def rebuild_history_periods(
    history: DataFrame, snapshots: DataFrame, extract_dates: Sequence[str]
) -> DataFrame:
    """Return the history, rebuilding the period from each of ``extract_dates`` to the next extract."""
    intervals = list(itertools.pairwise([*_get_snapshot_dates(snapshots), None]))
    unchanged_intervals = F.lit(
        [list(interval) for interval in intervals if interval[0] not in extract_dates]
    )
    start = F.col("stretch")[0]
    end = F.col("stretch")[1]
    unchanged = history.withColumn(
        "stretch", F.explode(unchanged_intervals.cast("array<array<date>>"))
    )
    extracts = snapshots.filter(
        F.col("snapshot_date").isin(*map(date.fromisoformat, extract_dates))
    )
    restated = with_next_snapshot(
        deduplicate_customer_snapshots(extracts), snapshots, "snapshot_date"
    )
    period_dfs = [
        unchanged.withColumns(
            {
                "valid_from": F.greatest("valid_from", start),
                "valid_to": F.least("valid_to", end),
            }
        ),
        restated.withColumnsRenamed(
            {"snapshot_date": "valid_from", "next_snapshot": "valid_to"}
        ),
    ]
    is_open = F.isnull("valid_to")
    periods = union_by_name(df.select(*_PERIOD_COLUMNS) for df in period_dfs)
    non_empty_periods = periods.filter(
        is_open | (F.col("valid_from") < F.col("valid_to"))
    )
    return merge_periods(non_empty_periods, "customer_id", SCD2_COLUMNS).withColumn(
        "is_current", is_open
    )


def _get_snapshot_dates(snapshots: DataFrame) -> list[str]:
    return sorted(partitions_in(snapshots, "snapshot_date"))
