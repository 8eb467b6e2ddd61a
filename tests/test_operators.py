"""Tests for joins, surrogate keys, allocation and reconciliation on small DataFrames."""

import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from loadbay.errors import CheckFailed
from loadbay.operators import joins
from loadbay.operators.allocation import allocate
from loadbay.operators.as_of import join_as_of, join_daily_series
from loadbay.operators.keys import require_no_collision
from loadbay.operators.reconcile import checksum_per_key, reconcile, assert_reconciled
from loadbay.operators.snapshots import snapshot_diff
from tests.support import assert_rows, make_df


def test_semi_and_anti_joins_are_null_safe_but_dimension_join_is_not(spark):
    facts = make_df(spark, "key int", [(None,), (0,), (1,)])
    dimension = make_df(spark, "key int, name string", [(None, "null"), (0, "zero")])
    assert_rows(
        joins.join_dimension(facts, dimension, ["key"]),
        [(None, None), (0, "zero"), (1, None)],
    )
    assert_rows(joins.semi_join(facts, dimension, ["key"]), [(None,), (0,)])
    assert_rows(joins.anti_join(facts, dimension, ["key"]), [(1,)])


def test_fits_broadcast_accounts_for_row_count_and_string_length(spark):
    assert joins.fits_broadcast(spark.range(1000))
    assert not joins.fits_broadcast(spark.range(10_000_000))
    assert not joins.fits_broadcast(
        spark.range(1000).withColumn("text", F.lit("x" * 100_000))
    )


@pytest.mark.parametrize("join", [join_as_of, join_daily_series])
def test_join_selects_latest_version_as_of_fact_date(spark, join):
    rng = random.Random(0)
    days = [date(2024, 2, 20) + timedelta(n) for n in range(20)]
    versions = [(key, day) for key in range(4) for day in rng.sample(days[3:-3], key)]
    facts = [(key, day) for key in (None, *range(5)) for day in (None, *days)]
    expected = [
        (
            key,
            day,
            max(
                [d for k, d in versions if k == key and day and d <= day], default=None
            ),
        )
        for key, day in facts
    ]
    joined = join(
        make_df(spark, "key int, day date", facts),
        make_df(spark, "key int, since date", versions),
        key="key",
        fact_date="day",
        version_date="since",
    )
    assert_rows(joined, expected)


def largest_remainder_shares(cents: int, weights: list[int | None]) -> list[int]:
    weights = [max(weight or 0, 0) for weight in weights]
    weights = weights if any(weights) else [1] * len(weights)
    quotas = [Fraction(abs(cents) * weight, sum(weights)) for weight in weights]
    shares = [int(quota) for quota in quotas]
    by_remainder = sorted(range(len(quotas)), key=lambda i: shares[i] - quotas[i])
    for i in by_remainder[: abs(cents) - sum(shares)]:
        shares[i] += 1
    return [-share if cents < 0 else share for share in shares]


def test_allocation_matches_largest_remainder_reference(spark):
    rng, max_cents = random.Random(0), 10**12 - 1

    def cents_to_decimal(cents):
        return None if cents is None else Decimal(cents) / 100

    parts, totals, expected = [], [], []
    for key, size in enumerate([1500, *[1, 2, 3, 7] * 15]):
        cents = rng.choice([None, 1, -100, 99_999, max_cents]) if key else 1000
        weights = [rng.choice([None, -5, 0, 1, 333, max_cents]) for _ in range(size)]
        totals.append((key, cents_to_decimal(cents)))
        parts += [
            (key, part, cents_to_decimal(weight)) for part, weight in enumerate(weights)
        ]
        shares = largest_remainder_shares(cents or 0, weights)
        expected += [
            (key, part, cents_to_decimal(share)) for part, share in enumerate(shares)
        ]
    shares = allocate(
        make_df(spark, "key int, part int, size decimal(12,2)", parts),
        make_df(spark, "key int, cost decimal(12,2)", totals),
        key="key",
        part_id="part",
        weight="size",
        amount="cost",
    )
    assert_rows(shares, expected)


def test_surrogate_key_collision_raises(spark):
    df = make_df(
        spark, "sku string, key bigint", [("A", 1), ("A", 1), ("B", 2), ("C", 2)]
    )
    require_no_collision(df.filter("key = 1"), "sku", "key")
    with pytest.raises(CheckFailed, match="'B' and 'C' share the key 2"):
        require_no_collision(df, "sku", "key")


def test_snapshot_diff_is_null_safe(spark):
    schema = "key int, a string, b string"
    old = make_df(spark, schema, [(1, None, None), (2, None, "x"), (3, None, None)])
    new = make_df(spark, schema, [(1, None, None), (2, "", "X"), (4, None, None)])
    expected = [
        (1, "same", None),
        (2, "update", "a,b"),
        (3, "delete", None),
        (4, "insert", None),
    ]
    assert_rows(snapshot_diff(old, new, ["key"], ["a", "b"]), expected)


def test_reconcile_matches_null_keys(spark):
    source = make_df(spark, "key int, n int", [(None, 1), (1, 2), (2, 3)])
    target = make_df(spark, "key int, n int", [(None, 1), (1, 5), (3, 4)])
    assert_rows(
        reconcile(source, target, ["key"]),
        [
            (None, 1, 1, "equal"),
            (1, 2, 5, "differs"),
            (2, 3, 0, "source_only"),
            (3, 0, 4, "target_only"),
        ],
    )


def test_checksum_ignores_row_order_but_detects_swapped_column_values(spark):
    def compute_checksum(rows):
        return checksum_per_key(make_df(spark, "key int, a int, b int", rows), ["key"])

    original = compute_checksum([(1, 5, None), (1, 6, 7)])
    assert_reconciled(original, compute_checksum([(1, 6, 7), (1, 5, None)]), ["key"])
    with pytest.raises(CheckFailed, match="differs"):
        assert_reconciled(
            original, compute_checksum([(1, None, 5), (1, 6, 7)]), ["key"]
        )
