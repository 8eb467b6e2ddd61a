"""Tests for physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from loadbay.jobs import JOBS
from loadbay.operators.joins import join_dimension, filter_to_batch_keys
from loadbay.operators.ranking import latest_per_key
from loadbay.plans import cleaning, customers, orders, reports
from loadbay.sinks.upsert import paired_with_stored, read_partitions_excluding
from loadbay.sinks.versioned import VersionedTable
from tests.support import get_executed_plan

JOBS_WITH_JOINS = [*cleaning.JOBS, *customers.JOBS, *orders.JOBS, *reports.JOBS]


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize("job", JOBS_WITH_JOINS)
def test_plan_has_no_cross_joins_or_python_udfs(cluster_like, awkward_dir, capsys, job):
    job(cluster_like, awkward_dir).explain()
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|Pandas", capsys.readouterr().out
    )


def test_dimension_join_handles_skew_after_deduplication(cluster_like):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    facts = cluster_like.range(0, 30_000, 1, 8).select(
        key, F.xxhash64("id").alias("value")
    )
    versions = cluster_like.range(100).select(
        F.col("id").alias("key"), F.lit(1).alias("version")
    )
    dimension = latest_per_key(versions.repartition(2), ["key"], ["version"])
    assert "skew=true" in get_executed_plan(join_dimension(facts, dimension, ["key"]))


def test_batch_joins_skip_empty_target_and_avoid_shuffles(
    cluster_like, tmp_path, capsys
):
    table = VersionedTable(
        cluster_like, str(tmp_path), "id bigint, part bigint", "part"
    )
    batch = cluster_like.range(100).withColumn("part", F.col("id") % 2)
    with paired_with_stored(table, batch, ["id"], []) as joined:
        joined.explain()
    assert "Join" not in capsys.readouterr().out

    table.append(batch)
    assert (
        count_shuffles(
            get_executed_plan(
                read_partitions_excluding(table, ["0"], batch.select("id"), ["id"])
            )
        )
        == 0
    )
    assert (
        count_shuffles(
            get_executed_plan(filter_to_batch_keys(table.read(), batch, ["id"]))
        )
        == 0
    )


def test_deduplication_applies_partial_group_limit_before_shuffle(
    cluster_like, awkward_dir
):
    plan = get_executed_plan(JOBS["unpivot_line_measures"](cluster_like, awkward_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(cluster_like, awkward_dir):
    cluster_like.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(JOBS["filter_discounted_lines"](cluster_like, awkward_dir))
    assert (
        "GreaterThanOrEqual(l_discount,0.05)" in plan
        and "LessThan(l_quantity,24.0)" in plan
    )
    assert "l_tax" not in plan


def test_each_payload_is_parsed_once(cluster_like, awkward_dir):
    plan = get_executed_plan(JOBS["reconcile_payments"](cluster_like, awkward_dir))
    assert plan.count("parseJson") == 1


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("type_customer_fields", 0),
        ("flatten_payment_fees", 0),
        ("largest_orders", 0),
        ("order_milestones", 1),
        ("expand_event_props", 1),
        ("diff_customer_snapshots", 3),
    ],
)
def test_shuffle_count_stays_within_limit(cluster_like, awkward_dir, name, most):
    assert (
        count_shuffles(get_executed_plan(JOBS[name](cluster_like, awkward_dir))) <= most
    )
