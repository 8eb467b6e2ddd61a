"""Tests for event erasure, expiry and compaction, mainly on tables written by a previous run."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loadbay.errors import StaleFilesError
from loadbay.operators import joins
from loadbay.plans import loads
from loadbay.plans.loads.events import append_daily_files, event_table
from loadbay.sinks.versioned import VersionedTable
from loadbay.sources.schemas import SCHEMAS
from tests.support import (
    SimulatedCrash,
    assert_rows,
    get_parquet_mtimes,
    make_df,
    run_with_manual_cleanup,
    write_tables,
)


def make_event(event_id, customer_id, day, month=1, year=2024):
    ids = {"event_id": event_id, "customer_id": customer_id}
    return ids | {"received_at": datetime(year, month, day), "amount": Decimal(2)}


def read_event_ids_on_disk(root_dir) -> list[int]:
    tables = (
        pq.ParquetFile(path).read(["event_id"]) for path in get_parquet_mtimes(root_dir)
    )
    return sorted(
        event_id for table in tables for event_id in table["event_id"].to_pylist()
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_erased_events_are_removed_from_disk(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    source_dir = write_tables(
        tmp_path / "source",
        event_feed=[
            make_event(1, 7, 1),
            make_event(2, 7, 2),
            make_event(3, None, 2),
            make_event(4, 7, 3),
        ],
        erasure_requests=[
            (1, 7, datetime(2024, 1, 2)),
            (2, None, datetime(2025, 1, 1)),
        ],
    )
    target = tmp_path / "target"
    loads.erase_customer_events(spark, source_dir, str(target))
    mtimes_before = get_parquet_mtimes(target)
    assert read_event_ids_on_disk(target) == [3, 4]

    rerun_report = loads.erase_customer_events(spark, source_dir, str(target))
    assert rerun_report.agg(F.sum("rows_erased")).first()[0] == 0
    assert get_parquet_mtimes(target) == mtimes_before


def test_subsequent_erasure_fails_until_stale_files_are_deleted(spark, tmp_path):
    feed = [make_event(1, 7, 1), make_event(2, 8, 2)]
    target = str(tmp_path)
    first_source = write_tables(
        tmp_path / "first", event_feed=feed, erasure_requests=[]
    )
    loads.erase_customer_events(spark, first_source, target)
    unaffected_files = (
        event_table(spark, target, "received_date").read(["2024-01-02"]).inputFiles()
    )

    requests = [(1, 7, datetime(2024, 2, 1))]
    feed = [*feed, make_event(3, 7, 3), make_event(4, 8, 3)]
    second_source = write_tables(
        tmp_path / "second", event_feed=feed, erasure_requests=requests
    )
    for _ in range(2):
        with pytest.raises(StaleFilesError, match="received_date=2024-01-01$"):
            loads.erase_customer_events(spark, second_source, target)
    report = run_with_manual_cleanup(
        loads.erase_customer_events, spark, second_source, target
    )
    assert_rows(report.select("rows_before", "rows_erased"), [(1, 1), (1, 0), (2, 1)])
    assert read_event_ids_on_disk(target) == [2, 4]
    assert set(unaffected_files) < set(
        event_table(spark, target, "received_date").read().inputFiles()
    )


def test_crash_between_commit_and_purge_is_detected(spark, tmp_path, monkeypatch):
    def simulate_crash(table):
        raise SimulatedCrash

    feed = [make_event(1, 7, 1), make_event(2, 8, 1)]
    requests = [(1, 7, datetime(2024, 2, 1))]
    source_dir = write_tables(
        tmp_path / "source", event_feed=feed, erasure_requests=requests
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(VersionedTable, "purge_own_retired", simulate_crash)
        loads.erase_customer_events(spark, source_dir, str(tmp_path))
    (tmp_path / "events_by_received_date/data/write=3-killed/_temporary").mkdir(
        parents=True
    )
    with pytest.raises(StaleFilesError, match="write=1-.* .*write=3-killed"):
        loads.erase_customer_events(spark, source_dir, str(tmp_path))
    run_with_manual_cleanup(
        loads.erase_customer_events, spark, source_dir, str(tmp_path)
    )
    assert read_event_ids_on_disk(tmp_path) == [2]


def test_interrupted_compaction_does_not_lose_or_duplicate_events(
    spark, tmp_path, stop_before
):
    feed = [make_event(day, 7, day) for day in (1, 1, 2, 31)] + [
        make_event(9, 7, 1, 2) | {"amount": None}
    ]
    source_dir = write_tables(tmp_path / "source", event_feed=feed)
    target = f"{tmp_path}/target"
    assert_rows(
        loads.compact_event_files(spark, source_dir),
        [(date(2024, 1, 1), 4, 3, 8, 3, 1), (date(2024, 2, 1), 1, 1, 0, 1, 1)],
    )
    stop_before(lambda commit_no: commit_no == 2)
    with pytest.raises(SimulatedCrash):
        loads.compact_event_files(spark, source_dir, target)

    events = event_table(spark, target, "received_month").read()
    days_per_file = events.groupBy(F.input_file_name()).agg(
        F.count_distinct("received_at").alias("days")
    )
    assert_rows(days_per_file.select("days"), [(1,)] * 4)
    with pytest.raises(StaleFilesError, match="complete the compaction"):
        loads.compact_event_files(spark, source_dir, target)
    run_with_manual_cleanup(loads.compact_event_files, spark, source_dir, target)
    assert (
        read_event_ids_on_disk(target) == [1, 1, 2, 9, 31]
        and len(get_parquet_mtimes(target)) == 2
    )


def test_expiry_is_age_based_despite_gaps_and_future_partitions(spark, tmp_path):
    days = [date(2010, 1, 1), date(2015, 1, 1), date(2023, 11, 30), date(2023, 12, 1)]
    days += [date(2024, 1, 9), date(2024, 2, 9), date(2024, 3, 9), date(2099, 1, 1)]
    feed = [
        make_event(i, 7, day.day, day.month, day.year) for i, day in enumerate(days)
    ]
    source_dir = write_tables(tmp_path / "source", event_feed=feed)
    totals = loads.expire_old_events(
        spark, source_dir, str(tmp_path), 3, date(2024, 3, 15)
    )
    assert_rows(
        totals.select("received_date", "is_expired"),
        zip(days, [True] * 3 + [False] * 5),
    )
    assert read_event_ids_on_disk(tmp_path / "events_by_received_month") == [
        3,
        4,
        5,
        6,
        7,
    ]
    with pytest.raises(StaleFilesError, match="received_month=2023-12-01"):
        loads.expire_old_events(spark, source_dir, str(tmp_path), 3, date(2024, 4, 1))


@pytest.mark.parametrize("fatal", [3, 4, None])
def test_backfill_into_expired_month_is_not_double_counted(
    spark, tmp_path, stop_before, fatal
):
    source_dir = write_tables(
        tmp_path / "source", event_feed=[make_event(1, 7, 5), make_event(2, 7, 5, 6)]
    )
    stop_before(lambda commit_no: commit_no == fatal)
    try:
        loads.expire_old_events(spark, source_dir, str(tmp_path))
    except SimulatedCrash:
        assert fatal
    backfill_df = make_df(
        spark, SCHEMAS["event_feed"], [make_event(1, 7, 5), make_event(3, 7, 5)]
    )
    append_daily_files(event_table(spark, str(tmp_path), "received_month"), backfill_df)
    assert_rows(
        run_with_manual_cleanup(
            loads.expire_old_events, spark, source_dir, str(tmp_path)
        ),
        [(date(2024, 1, 5), None, 2, 4, True), (date(2024, 6, 5), None, 1, 2, False)],
    )


@pytest.mark.parametrize("fatal", [None, 2, 3, 4, 6])
def test_event_store_recovers_to_same_state_after_crash(
    spark, tmp_path, stop_before, fatal
):
    source_dir = write_tables(
        tmp_path / "source",
        event_feed=[
            *[
                make_event(1, 7, 5),
                make_event(2, 8, 5),
                make_event(2, 8, 5),
                make_event(3, None, 5),
            ],
            *[
                make_event(4, 8, 1, 4),
                make_event(5, 9, 1, 4),
                make_event(6, 7, 2, 4),
                make_event(7, 8, 2, 4),
            ],
        ],
        # The second request arrives after the customer's January events were rolled up into totals.
        erasure_requests=[(1, 7, datetime(2024, 2, 1)), (2, 8, datetime(2024, 6, 1))],
    )
    args = (loads.maintain_event_store, spark, source_dir, str(tmp_path))
    stop_before(lambda commit_no: commit_no == fatal)
    if fatal:
        with pytest.raises(SimulatedCrash):
            run_with_manual_cleanup(*args)
    expected = [
        (date(2024, 1, 5), 1, 2, 0, 4, 0),
        (date(2024, 4, 1), 1, 1, 0, 2, 0),
        (date(2024, 4, 2), 1, 0, 1, 2, 1),
    ]
    assert_rows(run_with_manual_cleanup(*args), expected)
    assert read_event_ids_on_disk(tmp_path / "event_store/events") == [6]
    if not fatal:
        paths_before = set(tmp_path.rglob("*"))
        assert_rows(run_with_manual_cleanup(*args), expected)
        assert set(tmp_path.rglob("*")) == paths_before
