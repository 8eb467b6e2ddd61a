"""Tests that approximate aggregates stay within their documented error bounds."""

import bisect
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from loadbay.plans.estimates import sketches
from tests.support import write_tables


@pytest.fixture(scope="module")
def wide_dir(spark, tmp_path_factory):
    """Write data too high-cardinality to sketch exactly, with keys at both hot-key boundaries."""
    row_count = 60_000
    keys = (
        [-1] * (row_count // 100)
        + [-2] * (row_count // 200 - 1)
        + [-3] * (row_count // 3)
    )
    keys += range(row_count - len(keys))
    timestamps = [
        datetime(2024, 1, 30) + timedelta(days=n % 4) for n in range(row_count)
    ]
    rows = [
        {
            "customer_id": key,
            "product_id": key,
            "amount": Decimal(key),
            "received_at": ts,
            "arrived_at": ts,
        }
        for key, ts in zip(keys, timestamps)
    ]
    tables = dict.fromkeys(sketches.MONITORED_KEYS, rows)
    return write_tables(tmp_path_factory.mktemp("wide"), **tables)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir", "wide_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def read_non_null_rows(source_dir, table, *columns):
    arrow_table = pq.read_table(
        f"{source_dir}/{table}.parquet", columns=list(columns)
    ).drop_null()
    return list(zip(*arrow_table.to_pydict().values()))


def test_active_customer_estimates_are_within_five_percent(spark, source_dir):
    events = read_non_null_rows(source_dir, "event_feed", "received_at", "customer_id")
    first_day = min((ts.date() for ts, _ in events), default=None)
    customers_by_period = defaultdict(set)
    for ts, customer_id in events:
        day = ts.date()
        for period in (("day", day), ("month", day.replace(day=1)), ("all", first_day)):
            customers_by_period[period].add(customer_id)
    estimates = sketches.approx_active_customers(spark, source_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(customers_by_period)
    for grain, start, estimate in estimates:
        assert estimate == pytest.approx(
            len(customers_by_period[grain, start]), rel=0.05, abs=2
        )


def test_percentiles_are_input_values_within_rank_tolerance(spark, source_dir):
    amounts_by_month = defaultdict(list)
    for amount, ts in sorted(
        read_non_null_rows(source_dir, "order_lines", "amount", "arrived_at")
    ):
        amounts_by_month[ts.date().replace(day=1)].append(amount)
    estimates = sketches.approx_amount_quantiles(spark, source_dir).collect()
    assert (
        len({row[:2] for row in estimates})
        == len(estimates)
        == 5 * len(amounts_by_month)
    )
    for month, percentile, count, estimate in estimates:
        amounts = amounts_by_month[month]
        min_rank = bisect.bisect_left(amounts, estimate) + 1
        max_rank = bisect.bisect(amounts, estimate)
        tolerance = 0.002 * count + 1
        assert count == len(amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_hot_keys_are_reported_and_infrequent_keys_excluded(spark, source_dir):
    report_rows = sketches.find_hot_keys(spark, source_dir).collect()
    for table, columns in sketches.MONITORED_KEYS.items():
        for column in columns:
            counts = Counter(
                key for (key,) in read_non_null_rows(source_dir, table, column)
            )
            total = counts.total()
            hot_keys = {
                row.key_value: row
                for row in report_rows
                if row[0] == f"{table}.{column}"
            }
            assert {
                key for key, count in counts.items() if count * 100 >= total
            } <= set(hot_keys)
            for key, row in hot_keys.items():
                assert row.total_rows == total and counts[key] * 200 >= total
                assert abs(row.estimated_rows - counts[key]) * 200 <= total
