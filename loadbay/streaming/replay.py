"""Backfill a streaming job by replaying stored feeds in arrival order.

State is evicted only between batches, so the full history cannot be processed as one batch. A
single pass splits the feeds into deliveries of roughly equal size. Each delivery is moved into
the job's inbox once the running query has processed the previous one.
"""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.errors import JobError
from loadbay.functions.ranges import bucket_index
from loadbay.operators.reshape import union_by_name
from loadbay.sinks.folders import Folder
from loadbay.sources.increments import extract_since
from loadbay.sources.schemas import ARRIVAL_COLUMNS
from loadbay.sources.tables import read_feed
from loadbay.streaming.job import StreamJob, state_partitions

ROWS_PER_TASK_AND_DELIVERY = 500_000
MIN_DELIVERIES = 2

# Each task writes one file per delivery. Above this limit, rows are first shuffled by delivery.
_MAX_FILES_PER_TASK = 8
# The relative error in delivery size is roughly the inverse of this value.
_BOUNDARY_PERCENTILE_ACCURACY = 50
_IMMEDIATE_TRIGGER_INTERVAL = "0 seconds"
_DELIVERIES_PER_START = 16


@dataclass(frozen=True)
class _BackfillState:
    """A backfill's staging folder, delivery count and arrival-time high-water mark per feed."""

    folder: str = ""
    deliveries: int = 0
    marks: Mapping[str, str | None] = field(default_factory=dict)


def replay(job: StreamJob, source_dir: str, deliveries: int | None = None) -> DataFrame:
    """Run the job on all unprocessed rows of its feeds and return its result."""
    if job.max_files_per_batch:
        raise JobError(
            "a delivery's files are in no order, so a batch has to take all of them"
        )
    backfill_log = Folder(job.spark, f"{job.folder}/backfills")
    record_names = backfill_log.names()
    last_backfill = (
        _BackfillState(**backfill_log.read_record(record_names[-1]))
        if record_names
        else _BackfillState()
    )
    _process_staged_deliveries(job, last_backfill, is_own=False)

    incremental_dfs, high_water_marks = {}, {}
    for feed in job.feeds:
        feed_df = read_feed(
            job.spark, source_dir, feed, since=last_backfill.marks.get(feed)
        )
        incremental_dfs[feed], mark = extract_since(
            feed_df, ARRIVAL_COLUMNS[feed], last_backfill.marks.get(feed)
        )
        high_water_marks[feed] = mark or last_backfill.marks.get(feed)
    if high_water_marks != last_backfill.marks:
        boundaries = _compute_delivery_boundaries(job, incremental_dfs, deliveries)
        backfill = _BackfillState(
            _stage_deliveries(job, incremental_dfs, boundaries),
            len(boundaries) + 1,
            high_water_marks,
        )
        backfill_log.publish_record(
            f"{len(record_names) + 1:06d}.json", asdict(backfill)
        )
        _process_staged_deliveries(job, backfill, is_own=True)
    return job.result()


def _compute_delivery_boundaries(
    job: StreamJob, feed_dfs: Mapping[str, DataFrame], deliveries: int | None
) -> list[str]:
    """Return the starting arrival time of each delivery after the first."""
    arrivals_df = union_by_name(
        feed_df.select(F.col(ARRIVAL_COLUMNS[feed]).alias("at"))
        for feed, feed_df in feed_dfs.items()
    )
    if deliveries is None:
        rows_per_delivery = state_partitions(job.spark) * ROWS_PER_TASK_AND_DELIVERY
        deliveries = max(
            MIN_DELIVERIES, math.ceil(arrivals_df.count() / rows_per_delivery)
        )
    percentiles = [index / deliveries for index in range(deliveries)]
    start_times = F.percentile_approx(
        "at", percentiles, _BOUNDARY_PERCENTILE_ACCURACY * deliveries
    )
    return (
        arrivals_df.agg(F.array_distinct(start_times).cast("array<string>")).first()[0]
        or []
    )[1:]


def _stage_deliveries(
    job: StreamJob, feed_dfs: Mapping[str, DataFrame], boundaries: list[str]
) -> str:
    """Write each feed to ``<feed>/delivery=<id>`` in a new staging folder and return its name."""
    staging_area = _staging_area(job)
    folder_name = staging_area.new_child("backfill-")
    start_times = F.lit(boundaries).cast("array<timestamp_ntz>")
    for feed, feed_df in feed_dfs.items():
        delivery_id = bucket_index(
            F.col(ARRIVAL_COLUMNS[feed]), start_times, len(boundaries)
        )
        deliveries_df = feed_df.select(*job.feeds[feed], delivery_id.alias("delivery"))
        if len(boundaries) >= _MAX_FILES_PER_TASK:
            deliveries_df = deliveries_df.hint("rebalance", "delivery")
        deliveries_df.write.parquet(
            f"{staging_area.path}/{folder_name}/{feed}", partitionBy="delivery"
        )
    return folder_name


def _process_staged_deliveries(
    job: StreamJob, backfill: _BackfillState, is_own: bool
) -> None:
    """Process the remaining staged deliveries and any input left unread by an interrupted run.

    A running query continuously lists its inbox and fails if a folder is deleted mid-listing. The
    query is therefore stopped periodically to delete the processed deliveries staged by this run,
    except for the most recent one.
    """
    staging_folder = Folder(job.spark, f"{_staging_area(job).path}/{backfill.folder}")
    delivery_ids = range(backfill.deliveries)
    moved_deliveries = []
    for start in delivery_ids[::_DELIVERIES_PER_START]:
        with job.running(_IMMEDIATE_TRIGGER_INTERVAL) as query:
            query.processAllAvailable()
            for delivery_id in delivery_ids[start : start + _DELIVERIES_PER_START]:
                moved_deliveries.append(
                    _move_delivery_to_inboxes(job, staging_folder, delivery_id)
                )
                query.processAllAvailable()
        while is_own and len(moved_deliveries) > 1:
            for inbox, folder_name in moved_deliveries.pop(0):
                inbox.remove_if_own(folder_name)
    job.require_none_late()


def _move_delivery_to_inboxes(
    job: StreamJob, staging_folder: Folder, delivery_id: int
) -> list[tuple[Folder, str]]:
    """Move each feed's partition for a delivery into its inbox and return the destinations."""
    destinations = []
    for feed in job.feeds:
        if staging_folder.has(partition_path := f"{feed}/delivery={delivery_id}"):
            inbox = job.inbox(feed)
            folder_name = inbox.new_child(f"delivery-{delivery_id}-")
            inbox.move_in(f"{staging_folder.path}/{partition_path}", folder_name)
            destinations.append((inbox, folder_name))
    return destinations


def _staging_area(job: StreamJob) -> Folder:
    """Return the staging root, located next to the inboxes so that it shares their file system."""
    return Folder(job.spark, f"{job.inbox_dir}/staged")
