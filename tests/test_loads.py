"""Tests that loads tolerate crashes and reruns, and rewrite only the affected files."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from loadbay.errors import CheckFailed
from loadbay.plans import loads
from loadbay.plans.loads import daily_revenue, lines, orders
from loadbay.plans.warehouse import refresh_sales_fact
from tests.support import (
    assert_rows,
    get_parquet_mtimes,
    write_tables,
)

IDEMPOTENT_JOBS = [
    loads.apply_late_extracts,
    loads.expire_old_events,
    loads.incremental_load_lines,
    loads.load_customer_history,
    loads.merge_order_changes,
    loads.refresh_daily_revenue,
    loads.restate_customer_history,
    loads.retry_held_lines,
    loads.upsert_customer_dimension,
    refresh_sales_fact,
]
# These jobs report what they changed, so a rerun returns a different result.
CHANGE_REPORTING_JOBS = [loads.erase_customer_events, loads.replace_changed_months]


def make_order_line(version_id, order_id, arrival_month, ship_date=None):
    return {
        "version_id": version_id,
        "order_id": order_id,
        "line_no": 1,
        "amount": Decimal(1),
        "ship_date": ship_date,
        "arrived_at": datetime(2024, arrival_month, 10),
    }


def test_full_load_drops_year_partitions_missing_from_source(spark, tmp_path):
    def run_load(name, *dates):
        rows = [
            {"o_orderkey": key, "o_orderdate": day} for key, day in enumerate(dates)
        ]
        source_dir = write_tables(tmp_path / name, orders=rows)
        return loads.full_load_orders(session, source_dir, str(tmp_path / "target"))

    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    run_load("first", datetime(1995, 1, 1), datetime(1996, 1, 1))
    assert_rows(
        run_load("second", datetime(1996, 1, 1), None).select("order_year"),
        [(1996,), (None,)],
    )


def test_full_load_fails_validation_when_rows_are_lost(spark, awkward_dir, monkeypatch):
    load_full = orders.load_full
    monkeypatch.setattr(
        orders, "load_full", lambda df, *args: load_full(df.limit(5), *args)
    )
    with pytest.raises(CheckFailed, match="source and target differ"):
        loads.full_load_orders(spark, awkward_dir)


def test_incremental_load_appends_without_rewrites_and_increments_run_no(
    spark, tmp_path
):
    def run_load(name, *rows):
        source_dir = write_tables(tmp_path / name, order_lines=rows)
        return loads.incremental_load_lines(
            spark, source_dir, str(target), run_dates=[None]
        )

    target = tmp_path / "target"
    run_load("first", make_order_line(1, 1, 1))
    mtimes_before = get_parquet_mtimes(target)
    result = run_load(
        "second",
        make_order_line(1, 1, 1),
        make_order_line(2, 1, 2),
        make_order_line(2, 1, 2),
    )
    assert_rows(result.select("version_id", "run_no"), [(1, 1), (2, 2)])
    assert mtimes_before.items() <= get_parquet_mtimes(target).items()


def test_correction_moves_line_and_rewrites_only_affected_partitions(spark, tmp_path):
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    on_time = [make_order_line(1, 1, 1, january), make_order_line(5, 2, 1, february)]
    correction = make_order_line(6, 1, 6, march)
    stale_version = make_order_line(4, 2, 6, january)
    source_dir = write_tables(
        tmp_path / "source", order_lines=[*on_time, correction, stale_version]
    )
    assert_rows(
        loads.replace_changed_months(spark, source_dir, str(tmp_path)),
        [(january, 1, 0, 0, True), (february, 1, 1, 1, False), (march, 0, 1, 1, True)],
    )
    table = lines.current_line_table(spark, str(tmp_path))
    assert table.partitions() == {str(february), str(march)}
    assert (
        len(
            [
                path
                for path in get_parquet_mtimes(tmp_path)
                if str(february) in str(path)
            ]
        )
        == 1
    )


def test_refresh_preserves_days_outside_date_range_even_if_stale(spark, tmp_path):
    outside, before, start, end = date(2024, 3, 1), *(
        date(2024, 4, n) for n in (9, 10, 20)
    )
    on_time = [
        make_order_line(1, 1, 1, outside),
        make_order_line(2, 2, 1, before),
        make_order_line(3, 3, 1, start),
    ]
    late = [
        make_order_line(4, 3, 6, before),
        make_order_line(5, 4, 6, end),
        make_order_line(6, 5, 6, outside),
    ]
    source_dir = write_tables(tmp_path / "source", order_lines=on_time + late)
    result = loads.refresh_daily_revenue(spark, source_dir, str(tmp_path), start, end)
    assert_rows(
        result.select("ship_date", "line_count", "refreshed"),
        [(outside, 1, False), (before, 1, False), (end, 1, True)],
    )
    table = daily_revenue.daily_revenue_table(spark, str(tmp_path))
    assert not [folder for folder in table.leftover_folders() if str(outside) in folder]
