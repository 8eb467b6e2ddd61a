"""Test that the sales fact shuffles small orders less than large ones, with identical results."""

import re
from datetime import date
from decimal import Decimal

import pytest

from loadbay.plans.warehouse import sales_fact
from loadbay.sources.schemas import SCHEMAS
from tests.support import (
    assert_job_result,
    assert_rows,
    get_executed_plan,
    make_df,
    write_tables,
)


def make_order_line(version_id, order_id, line_no, **fields):
    return {
        "version_id": version_id,
        "order_id": order_id,
        "line_no": line_no,
        **fields,
    }


@pytest.fixture
def plan_for(cluster_like, tmp_path, monkeypatch):
    """Build the fact from order line versions in several files and return its executed plan."""

    def capture_plan(df, *args, load=sales_fact.load_with_quarantine):
        plans.append(get_executed_plan(df))
        return load(df, *args)

    def build_plan(lines) -> str:
        source_dir = write_tables(
            tmp_path,
            order_changes=[
                {"change_id": n, "order_id": n, "op": "I"} for n in range(500)
            ],
            customer_snapshots=[{"customer_id": 1}],
            product_master=[{"product_id": 1}],
        )
        lines_df = make_df(cluster_like, SCHEMAS["order_lines"], lines)
        lines_df.repartition(8).write.parquet(f"{source_dir}/order_lines.parquet")
        sales_fact.build_sales_fact(cluster_like, source_dir)
        return plans.pop()

    plans = []
    monkeypatch.setattr(sales_fact, "load_with_quarantine", capture_plan)
    return build_plan


def test_full_rows_of_small_orders_are_shuffled_once(plan_for):
    plan = plan_for(
        [make_order_line(n, n // 4, n % 4, product_id=n) for n in range(2000)]
    )
    full_row_plan = plan[
        plan.index("AS orphan_line") : plan.index("FileScan parquet [version_id")
    ]
    assert full_row_plan.count("- Exchange ") == 1
    assert plan.count("FileScan") == 4 and "Broadcast" not in plan


def test_large_order_uses_map_side_deduplication_and_skew_join(plan_for):
    plan = plan_for(
        [
            make_order_line(n, n if n % 4 == 0 else 7, n, product_id=n)
            for n in range(6000)
        ]
    )
    assert re.search(r"WindowGroupLimit \[order_id\S+ line_no.*Partial", plan)
    assert "SortMergeJoin(skew=true) [coalesce(order_id" in plan


def test_hot_product_key_uses_skew_join(plan_for):
    plan = plan_for(
        [
            make_order_line(n, n % 500, n, product_id=n if n % 4 == 0 else 1)
            for n in range(6000)
        ]
    )
    assert "SortMergeJoin(skew=true) [product_id" in plan


def test_radix_sort_is_disabled_only_during_fact_write(spark, empty_dir, monkeypatch):
    def capture_conf(*args, load=sales_fact.load_with_quarantine):
        conf_values.append(spark.conf.get(conf_key))
        return load(*args)

    conf_key = "spark.sql.sort.enableRadixSort"
    conf_values = []
    monkeypatch.setattr(sales_fact, "load_with_quarantine", capture_conf)
    sales_fact.build_sales_fact(spark, empty_dir)
    assert conf_values == ["false"] and spark.conf.get(conf_key, None) is None


def test_no_lines_are_lost_when_large_orders_outnumber_partitions(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(sales_fact, "SMALL_ORDER_ROWS", 0)
    fact = sales_fact.build_sales_fact(spark, awkward_dir)
    assert_job_result(sales_fact.build_sales_fact, awkward_dir, fact)


@pytest.mark.parametrize("flooded_orders", [[], [1], [None, 2]])
def test_null_and_duplicate_handling_is_independent_of_order_size(
    spark, tmp_path, flooded_orders
):
    active_order = {"change_id": 1, "order_id": 1, "op": "I", "customer_id": 5}
    lines = [
        make_order_line(1, 1, 1, product_id=9, amount=Decimal(1)),
        make_order_line(2, 1, 1, product_id=7, amount=Decimal(2)),
        make_order_line(3, 1, 2, product_id=8),
        make_order_line(4, 1, None),
        make_order_line(5, None, 1),
        make_order_line(6, None, 1, product_id=7),
        make_order_line(7, 2, 1, product_id=9),
    ]
    duplicate_lines = 1001 * [row for row in lines if row["order_id"] in flooded_orders]
    source_dir = write_tables(
        tmp_path / "source",
        order_changes=2
        * [
            active_order | {"order_date": date(2024, 2, 3)},
            (2, 2, "D"),
            (3, None, "I"),
        ],
        order_lines=2 * lines + duplicate_lines,
        customer_snapshots=2 * [{"customer_id": 5}],
        product_master=[{"product_id": product_id} for product_id in (7, 8, 8, None)],
    )
    fact = sales_fact.build_sales_fact(spark, source_dir, str(tmp_path))
    assert_rows(
        fact.select("order_id", "date_key", "customer_key"), 4 * [(1, 20240203, 5)]
    )
    assert_rows(
        fact.select("line_no", "product_key", "net_amount"),
        [(1, 7, 2), (2, 8, None), (2, 8, None), (None, -1, None)],
    )
    orphans = spark.read.parquet(str(tmp_path / "sales_fact/outcome=quarantined"))
    assert_rows(
        orphans.select("orphan_line.version_id", "product_key"), [(6, 7), (7, -1)]
    )
