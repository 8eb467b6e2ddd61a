"""Tests for consistent streaming results across batches and restarts, and for state eviction."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from loadbay import streaming
from loadbay.errors import CheckFailed, JobError
from loadbay.operators import joins
from loadbay.sources.schemas import SCHEMAS
from loadbay.streaming import matches
from loadbay.streaming.job import StreamJob
from loadbay.streaming.live import open_stream
from loadbay.streaming.replay import replay
from loadbay.streaming.watermarks import deduplicate_within_chunks
from tests.awkward import MICROSECOND
from tests.support import (
    make_arrow_table,
    assert_job_result,
    assert_rows,
    get_executed_plan,
    make_df,
    count_rows_on_disk,
    count_rows_read,
    write_tables,
)

FILE_SINK_JOBS = {
    "landed_events": streaming.stream_land_events,
    "distinct_events": streaming.stream_drop_repeats,
    "hourly_totals": streaming.stream_hourly_totals,
    "sessions": streaming.stream_sessions,
    "payment_matches": streaming.stream_match_payments,
}
TABLE_UPDATE_JOBS = {
    "enriched_purchases": streaming.stream_enrich_purchases,
    "last_events": streaming.stream_upsert_last_event,
    "status_totals": streaming.stream_order_status_totals,
    "first_sent_payments": streaming.stream_drop_resent_payments,
}


def timestamp_at(hours: float) -> datetime:
    """Return a timestamp `hours` after noon on the day before DST starts in the session time zone."""
    return datetime(2024, 3, 9, 12) + timedelta(hours=hours)


def make_event(event_id, event_hour, received=None, **overrides):
    timestamps = {
        "event_ts": timestamp_at(event_hour),
        "received_at": timestamp_at(received or event_hour),
    }
    return {"event_id": event_id, "customer_id": 1, **timestamps, **overrides}


def make_message(message_id, received_at, **overrides):
    return {"message_id": message_id, "received_at": received_at, **overrides}


def make_order_change(change_id, order_id, op, **overrides):
    return {
        "change_id": change_id,
        "order_id": order_id,
        "op": op,
        "arrived_at": timestamp_at(0),
        **overrides,
    }


def write_inbox_files(job: StreamJob, **feeds) -> None:
    for feed, rows in feeds.items():
        staging_path = Path(job.inbox(feed).path) / "_draft"
        pq.write_table(make_arrow_table(SCHEMAS[feed], rows), staging_path)
        staging_path.rename(staging_path.with_name(f"{time.time_ns()}.parquet"))


def delete_last_commit(job: StreamJob) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after writing the last batch."""
    commits_dir = Path(job.checkpoint_dir) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def restarted(spark, tmp_path, awkward_dir):
    """Return a function that restarts a job from its checkpoint with one new file per feed."""

    def run(name, **feeds):
        job = open_stream(spark, name, str(tmp_path), catalogue_dir=awkward_dir)
        write_inbox_files(job, **feeds)
        job.catch_up()
        return job

    return run


def test_backfill_rerun_processes_only_new_rows(spark, tmp_path):
    events = [make_event(i, i) for i in range(12)]
    for rows in (events[:2], events[:2], events):
        source_dir = write_tables(tmp_path / f"source-{len(rows)}", event_feed=rows)
        landed_df = replay(
            open_stream(spark, "landed_events", str(tmp_path)), source_dir, 10
        )
    assert_rows(landed_df.select("event_id"), zip(range(12)))


def test_backfill_rejects_max_files_per_batch(spark, awkward_dir, tmp_path):
    job = open_stream(spark, "sessions", str(tmp_path), max_files_per_batch=1)
    with pytest.raises(JobError, match="in no order"):
        replay(job, awkward_dir)


def test_open_stream_rejects_state_path_with_spaces(spark, tmp_path):
    with pytest.raises(JobError, match="path with spaces"):
        open_stream(spark, "sessions", str(tmp_path / "two words"))


def test_stream_fails_on_missing_event_id_column(spark, tmp_path):
    job = open_stream(spark, "distinct_events", str(tmp_path))
    invalid_table = make_arrow_table(
        "id bigint, received_at timestamp_ntz",
        [(1, timestamp_at(0)), (2, timestamp_at(0))],
    )
    pq.write_table(invalid_table, f"{job.inbox('event_feed').path}/renamed.parquet")
    with pytest.raises(
        StreamingQueryException, match="USER_RAISED.* lacks its event_id"
    ):
        job.catch_up()


def test_running_stream_partitions_output_by_route(spark, tmp_path):
    job = open_stream(spark, "landed_events", str(tmp_path))
    query = job.start("100 milliseconds")
    for row in (
        make_event(1, 3, received=5),
        make_event(2, 2, received=5),
        make_event(3, 6, received=5),
    ):
        write_inbox_files(job, event_feed=[row])
        query.processAllAvailable()
    query.stop()
    for event_id, route in enumerate(["on_time", "late", "bad_clock"], start=1):
        landed_df = spark.read.parquet(f"{job.output_dir}/route={route}")
        assert_rows(landed_df.select("event_id"), [(event_id,)])


def test_state_persists_across_trigger_modes(restarted):
    job = restarted("distinct_events", event_feed=[make_event(1, 0)])
    query = job.start("100 milliseconds")
    write_inbox_files(job, event_feed=[make_event(1, 0), make_event(2, 0)])
    query.processAllAvailable()
    query.stop()
    job = restarted(
        "distinct_events",
        event_feed=[make_event(1, 0), make_event(2, 0), make_event(3, 0)],
    )
    assert_rows(job.result().select("event_id"), [(1,), (2,), (3,)])


def test_deduplication_state_survives_restart_then_expires(restarted):
    first_event = make_event(1, 0, event_ts=None)
    restarted("distinct_events", event_feed=[first_event])
    job = restarted(
        "distinct_events", event_feed=[first_event, make_event(2, -99_999, received=48)]
    )
    assert_rows(job.result().select("event_id"), [(1,), (2,)])
    assert_rows(job.read_state("dedupe").select("key.event_id"), [(2,)])

    with pytest.raises(CheckFailed, match="dropped 1 rows"):
        restarted("distinct_events", event_feed=[first_event])


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("distinct_events", "event_ts"),
        ("hourly_totals", "window_start"),
        ("sessions", "session_start"),
    ],
)
def test_rows_at_or_before_epoch_are_not_dropped_as_late(restarted, name, column):
    timestamps = [datetime.min, datetime(1970, 1, 1), timestamp_at(0)]
    rows = [
        make_event(n, 0, event_ts=ts, received_at=ts) for n, ts in enumerate(timestamps)
    ]
    assert_rows(
        restarted(name, event_feed=rows).result().select(column), zip(timestamps)
    )


def test_hourly_window_accepts_late_events_until_emitted(restarted):
    restarted(
        "hourly_totals",
        event_feed=[make_event(1, 0.5), make_event(2, 2.5 + 5 / 60, received=2.5)],
    )
    job = restarted(
        "hourly_totals",
        event_feed=[make_event(3, 0.5, received=2.5), make_event(4, 24)],
    )
    columns = ["window_start", "event_count"]
    assert_rows(
        job.written().select(columns), [(timestamp_at(0), 2), (timestamp_at(2), 1)]
    )
    assert_rows(job.unfinished().select(columns), [(timestamp_at(24), 1)])


def test_late_event_merges_open_sessions_across_restart(restarted):
    columns = ["session_start", "session_end", "event_count"]
    job = restarted("sessions", event_feed=[make_event(1, 0), make_event(2, 1)])
    assert_rows(
        job.unfinished().select(columns),
        [(timestamp_at(0), timestamp_at(0), 1), (timestamp_at(1), timestamp_at(1), 1)],
    )
    job = restarted(
        "sessions", event_feed=[make_event(3, 0.5, received=2), make_event(4, 24)]
    )
    assert_rows(job.written().select(columns), [(timestamp_at(0), timestamp_at(1), 3)])
    assert_rows(
        job.unfinished().select(columns), [(timestamp_at(24), timestamp_at(24), 1)]
    )


def test_payment_deduplication_state_expires_one_day_after_last_resend(restarted):
    timestamps = [
        timestamp_at(0),
        timestamp_at(24),
        timestamp_at(48),
        timestamp_at(72) + MICROSECOND,
    ]
    for i, received_at in enumerate(timestamps):
        rows = [
            make_message(i, received_at, payload=""),
            make_message(i + 10, received_at),
        ]
        job = restarted("first_sent_payments", payment_messages=rows)
    assert_rows(job.result().select("message_id"), zip([0, 3, 10, 11, 12, 13]))
    job = restarted(
        "first_sent_payments",
        payment_messages=[make_message(4, timestamp_at(120), payload="x")],
    )
    assert_rows(job.recent.read().select("received_at"), [(timestamp_at(120),)])


def test_orders_match_payments_within_one_day_across_restarts(restarted):
    columns = ["change_id", "message_id"]
    job = restarted(
        "payment_matches",
        order_changes=[make_order_change(1, 1, "I"), make_order_change(2, 2, "I")],
    )
    assert_rows(job.result().select(columns), [(1, None), (2, None)])
    job = restarted(
        "payment_matches",
        order_changes=[make_order_change(3, 3, "I", arrived_at=timestamp_at(99))],
        payment_messages=[
            make_message(10, timestamp_at(24), order_id=1),
            make_message(11, timestamp_at(24) + MICROSECOND, order_id=2),
            make_message(12, timestamp_at(99), order_id=4),
        ],
    )
    assert_rows(job.written().select(columns), [(1, 10), (2, None)])
    assert_rows(job.waiting.read().select(columns), [(3, None), (None, 12)])

    with pytest.raises(CheckFailed, match="dropped 1 rows"):
        restarted(
            "payment_matches",
            payment_messages=[make_message(13, timestamp_at(1), order_id=2)],
        )
    assert_rows(job.late_rows["payment_messages"].read().select("message_id"), [(13,)])


def test_order_paid_in_earlier_batch_does_not_expire_as_unpaid(restarted):
    for hour in (0, 20, 50):
        orders = [make_order_change(hour, hour, "I", arrived_at=timestamp_at(hour))]
        messages = [make_message(hour, timestamp_at(hour), order_id=hour)]
        job = restarted(
            "payment_matches", order_changes=orders, payment_messages=messages
        )
    assert_rows(
        job.result().select("change_id", "message_id"), [(0, 0), (20, 20), (50, 50)]
    )


def test_batch_evaluates_join_once_and_avoids_redundant_scans(
    spark, tmp_path, monkeypatch
):
    job = open_stream(spark, "payment_matches", str(tmp_path))

    def make_paid_orders(order_ids, hour):
        rows = [
            make_order_change(n, n, "I", arrived_at=timestamp_at(hour))
            for n in order_ids
        ]
        rows += [make_message(n, timestamp_at(hour), order_id=n) for n in order_ids]
        return make_df(spark, job.table.schema.toDDL(), rows)

    def join_and_count_rows(orders, messages, original_join=matches.paired):
        count_udf = F.udf(
            lambda: joined_row_count.add(1) or True, "boolean"
        ).asNondeterministic()
        return original_join(orders, messages).filter(count_udf())

    job.apply_batch(make_paid_orders(range(1000), 0), 0)
    written_count = job.written().count()
    pending_count = job.held().count()
    joined_row_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(matches, "paired", join_and_count_rows)
    rows_read = count_rows_read(
        spark, lambda: job.apply_batch(make_paid_orders(range(1000, 1010), 50), 1)
    )
    assert joined_row_count.value == 10
    assert rows_read < 1.1 * (written_count + 2 * pending_count)
    assert (
        count_rows_read(spark, lambda: job.apply_batch(make_paid_orders([1010], 99), 2))
        < written_count / 4
    )
    assert_rows(
        job.result().select("change_id", "message_id"), [(n, n) for n in range(1011)]
    )


def test_duplicates_match_once_and_null_keys_never_match_across_empty_batch(restarted):
    orders = [
        make_order_change(1, 1, "I"),
        make_order_change(2, None, "I"),
        make_order_change(3, 3, "I"),
        make_order_change(4, 1, "I"),
    ]
    messages = [
        make_message(10, timestamp_at(0), order_id=1),
        make_message(11, timestamp_at(0)),
    ]
    restarted(
        "payment_matches", order_changes=2 * orders, payment_messages=2 * messages
    )
    restarted("payment_matches", order_changes=[], payment_messages=[])
    job = restarted(
        "payment_matches",
        order_changes=[
            *orders,
            make_order_change(5, None, "I", arrived_at=timestamp_at(99)),
        ],
        payment_messages=[*messages, make_message(12, timestamp_at(99), order_id=3)],
    )
    columns = ["change_id", "message_id"]
    finalized_rows = [(1, 10), (2, None), (3, None), (4, 10)]
    assert_rows(job.written().select(columns), finalized_rows)
    assert_rows(job.result().select(columns), [*finalized_rows, (5, None)])


def test_hot_key_in_later_batch_uses_skew_join(cluster_like, tmp_path, monkeypatch):
    job = open_stream(cluster_like, "payment_matches", str(tmp_path))
    write_inbox_files(
        job, order_changes=[make_order_change(i, i, "I") for i in range(50)]
    )
    job.catch_up()

    def join_and_capture_plan(orders, messages, original_join=matches.paired):
        plans.append(get_executed_plan(original_join(orders, messages)))
        return original_join(orders, messages)

    plans = []
    monkeypatch.setattr(matches, "paired", join_and_capture_plan)
    write_inbox_files(
        job,
        payment_messages=[
            make_message(n, timestamp_at(1), order_id=7) for n in range(6000)
        ],
    )
    job.catch_up()
    assert any("skew=true" in plan for plan in plans)
    assert job.result().count() == 6000 + 49


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_each_payload_occurrence_is_stored_once_with_or_without_broadcast(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    job = open_stream(
        spark, "first_sent_payments", str(tmp_path), max_files_per_batch=1
    )
    for i, payload in enumerate("aba"):
        write_inbox_files(
            job,
            payment_messages=[make_message(i, timestamp_at(10 * i), payload=payload)],
        )
    job.catch_up()
    assert_rows(
        job.recent.read().select("received_at"),
        [(timestamp_at(0),), (timestamp_at(10),), (timestamp_at(20),)],
    )
    assert_rows(job.result().select("message_id"), [(0,), (1,)])


def test_running_stream_quarantines_and_counts_rows_behind_watermark(
    spark, tmp_path, caplog
):
    job = open_stream(
        spark, "distinct_events", str(tmp_path), lateness=timedelta(hours=2)
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job.run, "100 milliseconds")
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        for rows in (
            [make_event(1, 5)],
            [make_event(2, 3.5), make_event(3, 2), make_event(4, 3)],
        ):
            write_inbox_files(job, event_feed=rows)
            query.processAllAvailable()
        deadline = time.monotonic() + 60
        while not job.rows_quarantined and time.monotonic() < deadline:
            time.sleep(0.1)
        quarantined_before_stop = job.rows_quarantined
        query.stop()
    assert quarantined_before_stop == 2 and "2 late rows" in caplog.text
    assert_rows(job.result().select("event_id"), [(1,), (2,)])
    assert_rows(job.late_rows["event_feed"].read().select("event_id"), [(3,), (4,)])


def test_late_rows_are_quarantined_once_after_restart(restarted):
    job = restarted("hourly_totals", event_feed=[make_event(1, 9)])
    write_inbox_files(job, event_feed=[make_event(2, 1), make_event(3, 1, received=9)])
    job.start().awaitTermination()
    with pytest.raises(CheckFailed, match="dropped 1 rows"):
        restarted("hourly_totals")
    late_rows_table = restarted("hourly_totals").late_rows["event_feed"]
    assert_rows(late_rows_table.read().select("event_id"), [(2,)])


@pytest.mark.parametrize(
    "name", ["enriched_purchases", "first_sent_payments", "payment_matches"]
)
def test_streams_compact_batch_directories(spark, tmp_path, name):
    source_dir = write_tables(
        tmp_path / "source",
        event_feed=[make_event(n, n, event_type="purchase") for n in range(5)],
        order_changes=[
            make_order_change(n, n, "I", arrived_at=timestamp_at(n)) for n in range(5)
        ],
        payment_messages=[
            make_message(n, timestamp_at(n), order_id=n, payload=str(n))
            for n in range(5)
        ],
        product_master=[],
        product_categories=[],
    )
    job = open_stream(spark, name, str(tmp_path), catalogue_dir=source_dir)
    result_df = replay(job, source_dir, deliveries=10)
    assert_job_result((FILE_SINK_JOBS | TABLE_UPDATE_JOBS)[name], source_dir, result_df)
    assert len({Path(file).parent for file in job.written().inputFiles()}) == 2


def test_backfill_starts_query_once_and_cleans_up_inbox(spark, tmp_path, monkeypatch):
    source_dir = write_tables(
        tmp_path, event_feed=[make_event(n, n) for n in range(12)]
    )
    job = open_stream(spark, "landed_events", str(tmp_path))
    start_calls = []
    monkeypatch.setattr(
        job,
        "start",
        lambda *args: start_calls.append(args) or StreamJob.start(job, *args),
    )
    assert replay(job, source_dir, deliveries=4).count() == 12
    assert len(start_calls) == 1 and count_rows_on_disk(job.inbox_dir) <= 4


def test_status_totals_update_per_batch_and_ignore_stale_update_after_delete(restarted):
    insert = make_order_change(1, 1, "I", status="NEW", total=Decimal(5))
    stale_update = make_order_change(2, 1, "U", status="PAID", total=Decimal(7))
    steps = [
        (insert, [("NEW", 1, 5)]),
        (make_order_change(3, 1, "D"), []),
        (stale_update, []),
    ]
    for row, expected_totals in steps:
        assert_rows(
            restarted("status_totals", order_changes=[row]).result(), expected_totals
        )


def test_enriched_purchases_keep_late_rows_and_drop_duplicates(restarted):
    oldest_event, old_event, new_event = (
        make_event(n, n * 5000, event_type="purchase") for n in range(3)
    )
    for rows in ([old_event, new_event], [oldest_event, old_event]):
        job = restarted("enriched_purchases", event_feed=rows)
    assert_rows(job.result().select("event_id"), zip(range(3)))


def test_chunk_deduplication_reduces_duplicates_before_shuffle(spark):
    key = F.when(F.col("id") % 3 > 0, F.col("id") + 2**62).otherwise(-1).alias("key")
    deduplicated_df = deduplicate_within_chunks(
        spark.range(0, 90_000, 1, 3).select(key), "key"
    )
    assert deduplicated_df.filter("key > 0").distinct().count() == 60_000
    assert 1 <= deduplicated_df.filter("key < 0").count() <= 9
