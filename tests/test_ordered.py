"""Test that scans over range-partitioned groups match window functions and split hot keys."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loadbay.operators import ordered
from loadbay.operators.percentiles import (
    cumulative_distribution,
    nearest_rank_percentile,
)
from loadbay.operators.sessions import sessionise
from tests.support import assert_rows, make_df, to_row_multiset


def make_skewed_df(spark, hot_key):
    """Put about half the rows on `hot_key`, with sparse values so some slices are all null."""
    rng = random.Random(0)
    rows = [
        (
            hot_key if rng.random() < 0.5 else f"key {rng.randrange(100)}",
            rng.choice([None, "", "a", 'é"\\']),
            step,
            rng.randrange(-9, 9) if rng.random() < 0.01 or step < 100 else None,
        )
        for step in range(2000)
    ]
    return make_df(spark, "key string, label string, step int, value int", rows)


@pytest.mark.parametrize("hot_key", ["hot", None])
@pytest.mark.parametrize("sampled", ["true", "step > 1900", "false"])
def test_scans_match_window_functions_for_any_range_boundaries(spark, hot_key, sampled):
    df = make_skewed_df(spark, hot_key)
    value = F.col("value")
    groups = ordered.build_ordered_groups(
        df, ["key"], ["label", "step"], like=df.filter(sampled)
    )
    scanned = groups.scan(
        position=ordered.row_number(),
        running=ordered.running_sum(value),
        whole=ordered.group_sum(value),
        known=ordered.last_non_null(value),
        before=ordered.lag(value),
        after=ordered.lead(value),
    )
    window = Window.partitionBy("key").orderBy("label", "step")
    expected = df.select(
        "*",
        F.row_number().over(window),
        F.sum(F.coalesce(value, F.lit(0))).over(window),
        F.sum(value).over(Window.partitionBy("key")),
        F.last(value, ignorenulls=True).over(window),
        F.lag(value).over(window),
        F.lead(value).over(window),
    )
    assert_rows(scanned.rows, to_row_multiset(expected))


def test_single_hot_key_is_split_across_partitions(cluster_like):
    df = cluster_like.range(100_000).withColumn("key", F.col("id") * 0)
    numbered = (
        ordered.build_ordered_groups(df, ["key"], ["id"])
        .scan(place=ordered.row_number())
        .rows
    )
    partition_counts = numbered.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("place") == F.col("id") + 1).alias("right")
    )
    sizes = [row.right for row in partition_counts.collect()]
    assert sum(sizes) == 100_000
    assert max(sizes) < 25_000


def test_session_can_span_multiple_slices(spark):
    start = datetime(2024, 3, 9)
    gap = timedelta(minutes=30)
    first_session = [(n, 1, start + n * gap) for n in range(1000)]
    after_timeout = (1000, 1, start + 1000 * gap + timedelta(microseconds=1))
    events = make_df(
        spark, "id int, user int, at timestamp_ntz", [*first_session * 2, after_timeout]
    )
    expected = [(*event, 1, start, event[0] + 1) for event in first_session]
    expected.append((*after_timeout, 2, after_timeout[2], 1))
    assert_rows(sessionise(events, "user", "at", "id", gap), expected)


def test_percentiles_match_nearest_rank_reference(spark):
    rng = random.Random(0)
    groups = {
        size: sorted(rng.randrange(-500, 500) for _ in range(size))
        for size in (1, 2, 3000)
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    percents = (1, 50, 99, 100)
    actual = (
        cumulative_distribution(
            make_df(spark, "size int, value int", rows), ["size"], "value"
        )
        .groupBy("size")
        .agg(*[nearest_rank_percentile("value", percent) for percent in percents])
    )
    expected = [
        (size, *[values[math.ceil(size * percent / 100) - 1] for percent in percents])
        for size, values in groups.items()
    ]
    assert_rows(actual, expected)
