"""Event table maintenance: erasure requests and file compaction."""

import itertools
import json
import math
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.dates import truncate_to_date, truncate_to_month
from loadbay.functions.money import null_to_zero, sum_or_zero
from loadbay.operators.joins import join_dimension
from loadbay.operators.reshape import union_by_name
from loadbay.sinks.compaction import DEFAULT_FILE_BYTES, compact
from loadbay.sinks.upsert import read_partitions_excluding
from loadbay.sinks.versioned import Mark, VersionedTable
from loadbay.sinks.workspace import materialise, new_scratch_path
from loadbay.sources.increments import extract_after, extract_since
from loadbay.sources.schemas import SCHEMAS
from loadbay.sources.tables import read_feed, read_table

# Bounds on the target rows per task when distributing daily file writes evenly.
MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 5_000_000


def erase_customer_events(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Delete events received up to each customer's erasure request and return daily counts.

    New events are appended first; erased events are never reloaded. The job succeeds only if no
    file under the table still contains an erased event. It may only delete files it wrote itself,
    so it raises ``StaleFilesError`` until the other stale files are deleted too.
    """
    table = event_table(
        spark, target_dir or new_scratch_path(spark, "erasure"), "received_date"
    )
    append_new_events(table, read_new_events(table, source_dir))
    erased_counts = erase_events(
        table, read_table(spark, source_dir, "erasure_requests")
    )
    by_day = F.explode(_literal_map(erased_counts)).alias(
        "received_date", "rows_erased"
    )
    erasures = (
        spark.range(1)
        .select(by_day)
        .withColumn("received_date", truncate_to_date("received_date"))
    )
    rows_erased = null_to_zero(F.sum("rows_erased"))
    rows_after = F.count("event_id")
    return (
        union_by_name([erasures, table.read()])
        .groupBy("received_date")
        .agg(
            (rows_erased + rows_after).alias("rows_before"),
            rows_erased.alias("rows_erased"),
            rows_after.alias("rows_after"),
            F.count_distinct("customer_id").alias("customers_after"),
        )
    )


def event_table(
    spark: SparkSession, target_dir: str, partition_column: str
) -> VersionedTable:
    """Return the event table, partitioned by ``received_date`` or ``received_month``.

    Its mark stores the latest arrival time.
    """
    schema = f"{SCHEMAS['event_feed']}, {partition_column} date"
    return VersionedTable(
        spark, f"{target_dir}/events_by_{partition_column}", schema, partition_column
    )


def read_new_events(table: VersionedTable, source_dir: str) -> DataFrame:
    """Read the feed events received after the table's high-water mark."""
    latest_arrival = _latest_arrival(table)
    feed = read_feed(table.spark, source_dir, "event_feed", since=latest_arrival)
    return extract_after(feed, "received_at", latest_arrival)


def append_new_events(table: VersionedTable, feed: DataFrame) -> None:
    """Deduplicate and append the events received after the table's high-water mark."""
    events, latest_arrival = extract_since(feed, "received_at", _latest_arrival(table))
    if latest_arrival:
        dated_events = events.distinct().withColumns(
            {
                "received_date": truncate_to_date("received_at"),
                "received_month": truncate_to_month("received_at"),
            }
        )
        table.append(
            table.arranged(dated_events),
            build_updated_mark(table, received_at=latest_arrival),
        )


def build_updated_mark(table: VersionedTable, **updates: object) -> Mark:
    """Return the table's mark merged with ``updates``.

    The mark preserves the latest arrival time even if that event is deleted.
    """
    return {**(table.mark or {}), "received_at": _latest_arrival(table), **updates}


def get_erasure_cutoffs(requests: DataFrame) -> DataFrame:
    """Return the inclusive erasure cutoff, ``erase_until``, for each requesting ``customer_id``."""
    by_customer = requests.filter(F.isnotnull("customer_id")).groupBy("customer_id")
    return materialise(
        by_customer.agg(F.max("requested_at").alias("erase_until")), "deadlines"
    )


def erase_events(table: VersionedTable, requests: DataFrame) -> dict[str, int]:
    """Rewrite partitions containing events to erase and return the deleted row count per day.

    The counts stay in the table's mark until the erasure completes, so they survive a failed run.
    """
    erasure_cutoffs = get_erasure_cutoffs(requests)
    is_erased = F.col("received_at") <= F.col("erase_until")
    events_to_erase = join_dimension(
        table.read(), erasure_cutoffs, ["customer_id"], "inner", is_erased
    )
    matched_counts = Counter(
        dict(
            events_to_erase.groupBy(F.col("received_date").cast("string"))
            .count()
            .collect()
        )
    )
    erased_counts = matched_counts + Counter((table.mark or {}).get("erased"))
    if matched_counts:
        retained_events = read_partitions_excluding(
            table, matched_counts, erasure_cutoffs, ["customer_id"], is_erased
        )
        table.replace_partitions(
            retained_events,
            matched_counts,
            build_updated_mark(table, erased=erased_counts),
        )
    table.require_no_leftovers("erasure")
    if erased_counts:
        table.set_mark(build_updated_mark(table, erased={}))
    return erased_counts


def compact_event_files(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Compact each month's daily files to about ``file_bytes`` each and return monthly statistics.

    New events are appended first, as single-day files. If the small files were written by an
    earlier run, the table is still compacted, but the job raises ``StaleFilesError`` until they
    are deleted.
    """
    table = event_table(
        spark, target_dir or new_scratch_path(spark, "compaction"), "received_month"
    )
    events, latest_arrival = extract_since(
        read_new_events(table, source_dir), "received_at", None
    )
    if latest_arrival:
        append_daily_files(
            table, events, build_updated_mark(table, received_at=latest_arrival)
        )
    files_before = _file_counts(table)
    compact(table, file_bytes)
    table.require_no_leftovers("compaction")
    by_month = table.read().groupBy("received_month")
    month = F.col("received_month").cast("string")
    return by_month.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("event_id").alias("event_count"),
        sum_or_zero("amount").alias("amount"),
        files_before[month].alias("files_before"),
        _file_counts(table)[month].alias("files_after"),
    )


def append_daily_files(
    table: VersionedTable, events: DataFrame, mark: Mark = None
) -> None:
    """Append events to a month-partitioned table so that each file contains a single day.

    Each task handles one day of the month and writes one file per month. Large days are split
    across multiple tasks.
    """
    day = F.dayofmonth("received_at")
    row_counts = events.agg(
        *[F.count_if(day == day_no) for day_no in range(1, 32)]
    ).first()
    avg_rows_per_task = (
        sum(row_counts) // events.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_task = min(max(avg_rows_per_task, MIN_ROWS_PER_TASK), MAX_ROWS_PER_TASK)
    tasks_per_day = [
        max(math.ceil(row_count / rows_per_task), 1) for row_count in row_counts
    ]
    task_offset = F.lit([0, *itertools.accumulate(tasks_per_day)])[day - 1]
    task_id = task_offset + F.pmod(
        F.hash("event_id", F.spark_partition_id()), F.lit(tasks_per_day)[day - 1]
    )
    repartitioned = events.withColumn("task", task_id).repartitionById(
        sum(tasks_per_day), "task"
    )
    table.append(
        repartitioned.withColumn("received_month", truncate_to_month("received_at")),
        mark,
    )


def _file_counts(table: VersionedTable) -> Column:
    """Return a map column from partition to file count."""
    return _literal_map(
        {partition: table.size(partition)[0] for partition in table.partitions()}
    )


def _literal_map(counts: Mapping[str, int]) -> Column:
    return F.from_json(F.lit(json.dumps(counts)), "map<string, bigint>")


def _latest_arrival(table: VersionedTable) -> str | None:
    """Return the latest ``received_at`` from the mark, falling back to a table scan."""
    if "received_at" in (table.mark or {}):
        return table.mark["received_at"]
    latest = table.read().agg(F.max("received_at").cast("string"))
    return latest.first()[0] if table.version else None
