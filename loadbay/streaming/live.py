"""Entry points for running streaming jobs on live input files."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from loadbay.errors import JobError
from loadbay.streaming.activity import HourlyTotalsJob, LastEventsJob, SessionsJob
from loadbay.streaming.job import StreamJob
from loadbay.streaming.landing import (
    DistinctEventsJob,
    EnrichedPurchasesJob,
    EventLandingJob,
)
from loadbay.streaming.matches import PaymentMatchesJob
from loadbay.streaming.orders import StatusTotalsJob
from loadbay.streaming.payments import PaymentDeduplicationJob

STREAMS: dict[str, type[StreamJob]] = {
    job_class.name: job_class
    for job_class in (
        EventLandingJob,
        DistinctEventsJob,
        EnrichedPurchasesJob,
        HourlyTotalsJob,
        SessionsJob,
        LastEventsJob,
        StatusTotalsJob,
        PaymentDeduplicationJob,
        PaymentMatchesJob,
    )
}


def follow(
    spark: SparkSession,
    stream: str,
    inbox_dir: str,
    target_dir: str,
    interval: str | None = None,
    max_files_per_batch: int | None = None,
    catalogue_dir: str | None = None,
    lateness_minutes: int | None = None,
) -> DataFrame:
    """Run a streaming job on the files that arrive under ``<inbox_dir>/<feed>``.

    With a trigger ``interval`` such as "1 minute", the job runs until stopped. Without one, it
    processes the available files and exits. ``catalogue_dir`` holds the product tables required
    by ``enriched_purchases``.

    Jobs whose state expires accept out-of-order rows up to ``lateness_minutes`` late. Later rows
    are logged and quarantined in the job's ``late`` directory, and a run without an interval then
    fails.
    """
    lateness = None if lateness_minutes is None else timedelta(minutes=lateness_minutes)
    options = (max_files_per_batch, catalogue_dir, lateness)
    job = open_stream(spark, stream, target_dir, inbox_dir, *options)
    if interval:
        job.run(interval)
    else:
        job.catch_up()
    return job.result()


def open_stream(
    spark: SparkSession,
    stream: str,
    target_dir: str,
    inbox_dir: str | None = None,
    max_files_per_batch: int | None = None,
    catalogue_dir: str | None = None,
    lateness: timedelta | None = None,
) -> StreamJob:
    """Create the named job, ready to resume from its checkpoint in ``target_dir``."""
    common_args = (spark, target_dir, inbox_dir, max_files_per_batch, lateness)
    if STREAMS[stream] is not EnrichedPurchasesJob:
        return STREAMS[stream](*common_args)
    if catalogue_dir is None:
        raise JobError(f"{stream} needs a catalogue_dir")
    return EnrichedPurchasesJob(*common_args, catalogue_dir=catalogue_dir)
