"""Hold and retry order lines whose order or customer arrives late."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.errors import JobError
from loadbay.operators.joins import join_dimension
from loadbay.operators.reshape import union_by_name
from loadbay.plans.current import DELETE, latest_changes
from loadbay.sinks.keyed import SortedKeyedTable
from loadbay.sinks.versioned import VersionedTable
from loadbay.sinks.workspace import materialise_with_count, new_scratch_path
from loadbay.sources.increments import extract_between, extract_since
from loadbay.sources.schemas import SCHEMAS
from loadbay.sources.tables import read_feed, read_table

LOADED, HELD = "loaded", "held"

_LINES_SCHEMA = f"""
    {SCHEMAS["order_lines"]}, first_run int, first_reason string, loaded_run int,
    customer_id bigint, held_reason string, outcome string
"""
_AUDIT_COLUMNS = (
    "first_run",
    "first_reason",
    "loaded_run",
    "customer_id",
    "held_reason",
)
_INITIAL_MARK = {"run_no": 0, "run_date": "", "arrived_at": None}


def retry_held_lines(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_dates: Sequence[date | None] = (date(2024, 2, 15), date(2024, 4, 15), None),
) -> DataFrame:
    """Hold lines whose order or customer is missing and retry them in each subsequent run.

    Each run reads the source as of the start of its date, or in full for ``None``. Returns every
    line version with the run that first read it and either the run that loaded it or its hold
    reason: ``no_order``, ``deleted`` or ``no_customer``. Runs are idempotent.
    """
    target_dir = target_dir or new_scratch_path(spark, "held-lines")
    table = checked_line_table(spark, target_dir)
    orders = _order_lookup_table(spark, target_dir)
    for run_date in run_dates:
        _run_load(table, orders, source_dir, run_date)
    return table.read().select(
        "version_id", "order_id", "line_no", "amount", *_AUDIT_COLUMNS
    )


def checked_line_table(spark: SparkSession, target_dir: str) -> VersionedTable:
    """Return the table of validated lines, partitioned into ``LOADED`` and ``HELD``.

    The partitions are updated atomically, so no line appears in both.
    """
    return VersionedTable(
        spark, f"{target_dir}/checked_lines", _LINES_SCHEMA, "outcome"
    )


def _order_lookup_table(spark: SparkSession, target_dir: str) -> SortedKeyedTable:
    """Return the lookup table of each order's latest change, which avoids a full change log scan."""
    path = f"{target_dir}/checked_line_orders"
    schema = SCHEMAS["order_changes"]
    return SortedKeyedTable(spark, path, schema, "order_id", latest_changes)


def _run_load(
    table: VersionedTable,
    orders: SortedKeyedTable,
    source_dir: str,
    run_date: date | None,
) -> None:
    """Validate new and held lines, append the valid ones and hold the rest."""
    last_mark = table.mark or _INITIAL_MARK
    if run_date and str(run_date) <= max(
        last_mark["run_date"], last_mark["arrived_at"] or ""
    ):
        return
    if run_date and orders.has_reached(str(run_date)):
        raise JobError(
            f"cannot run as of {run_date}: a run has seen orders up to {orders.mark}"
        )

    def read_increment(
        feed_name: str, mark: str | None
    ) -> tuple[DataFrame, str | None]:
        feed = read_feed(table.spark, source_dir, feed_name, since=mark)
        visible = extract_between(feed, "arrived_at", None, run_date)
        return extract_since(visible, "arrived_at", mark)

    changes, changes_mark = read_increment("order_changes", orders.mark)
    if changes_mark:
        orders.upsert(changes, changes_mark)
    new_lines, arrived_at = read_increment("order_lines", last_mark["arrived_at"])
    held_lines = (
        table.read([HELD])
        .drop("customer_id")
        .withColumnRenamed("held_reason", "last_reason")
    )
    snapshots = read_table(table.spark, source_dir, "customer_snapshots")
    validated = _validate_lines(
        union_by_name([new_lines.distinct(), held_lines]),
        orders.read_keys(union_by_name([new_lines, held_lines])),
        extract_between(snapshots, "snapshot_date", None, run_date),
        last_mark["run_no"] + 1,
    )
    if not (run_date or arrived_at):
        reason_changed = ~F.col("held_reason").eqNullSafe(F.col("last_reason"))
        validated, changed_count = materialise_with_count(
            validated, "retried-lines", reason_changed
        )
        if not changed_count:
            return
    mark = {
        "run_no": last_mark["run_no"] + 1,
        "run_date": str(run_date or last_mark["run_date"]),
        "arrived_at": arrived_at or last_mark["arrived_at"],
    }
    table.replace_partitions(validated, [HELD], mark)
    table.purge_own_retired()


def _validate_lines(
    lines: DataFrame, orders: DataFrame, snapshots: DataFrame, run_no: int
) -> DataFrame:
    customers = snapshots.select(
        "customer_id", F.lit(True).alias("is_known")
    ).distinct()
    headers = join_dimension(
        orders.select("order_id", "op", "customer_id"), customers, ["customer_id"]
    )
    reason = (
        F.when(F.isnull("op"), "no_order")
        .when(F.col("op") == DELETE, "deleted")
        .when(F.isnotnull("customer_id") & F.isnull("is_known"), "no_customer")
    )
    return join_dimension(lines, headers, ["order_id"]).withColumns(
        {
            "first_run": F.coalesce("first_run", F.lit(run_no)),
            "first_reason": F.coalesce("first_reason", reason),
            "loaded_run": F.when(F.isnull(reason), run_no),
            "customer_id": F.when(F.isnull(reason), F.col("customer_id")),
            "held_reason": reason,
            "outcome": F.when(F.isnull(reason), LOADED).otherwise(HELD),
        }
    )
