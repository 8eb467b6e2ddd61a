"""Tests for the nightly load, sales fact, surrogate keys, exports, sampling and PII masking."""

import csv
import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadbay.errors import CheckFailed
from loadbay.plans import warehouse
from loadbay.plans.customers import link_customer_identities
from loadbay.plans.quality import orphan_order_lines
from loadbay.plans.warehouse.copies import mask_contacts
from loadbay.plans.warehouse.nightly import NightlyLoad, mart_table
from loadbay.sinks.journal import RunJournal
from loadbay.sources.tables import read_table
from tests.support import (
    SimulatedCrash,
    assert_job_result,
    assert_rows,
    get_parquet_mtimes,
    get_executed_plan,
    to_row_multiset,
    write_tables,
)

ORDER_TABLES = ("order_changes", "order_lines", "payment_messages")


def test_nightly_load_resumes_from_failed_stage(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def simulate_crash(load):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(NightlyLoad, "stage_customers", simulate_crash)
        warehouse.nightly_warehouse_load(spark, awkward_dir, str(tmp_path))
    assert mart_table(spark, str(tmp_path)).read().isEmpty()
    staged_mtimes = get_parquet_mtimes(tmp_path)

    mart_df = warehouse.nightly_warehouse_load(spark, awkward_dir, str(tmp_path))
    assert_job_result(warehouse.nightly_warehouse_load, awkward_dir, mart_df)
    assert staged_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    attempts = RunJournal(spark, str(tmp_path / "runs/000001")).attempts
    assert [(attempt["stage"], attempt["outcome"]) for attempt in attempts] == [
        ("orders", "finished"),
        ("lines", "finished"),
        ("customers", "failed"),
        ("customers", "finished"),
        ("mart", "finished"),
    ]
    quarantined_df = spark.read.parquet(
        str(tmp_path / "runs/000001/staging/lines/outcome=quarantined")
    )
    assert (
        attempts[1]["row_counts"]["quarantined"]
        == quarantined_df.dropna(subset="reasons").count()
    )
    assert attempts[-1]["row_counts"] == {"published": mart_df.count()}


def test_mart_is_not_published_when_validation_fails(
    spark, awkward_dir, tmp_path, monkeypatch
):
    published_rows = to_row_multiset(
        warehouse.nightly_warehouse_load(spark, awkward_dir, str(tmp_path))
    )
    build_mart = NightlyLoad.build_mart
    monkeypatch.setattr(
        NightlyLoad, "build_mart", lambda load: build_mart(load).limit(1)
    )
    with pytest.raises(CheckFailed):
        warehouse.nightly_warehouse_load(spark, awkward_dir, str(tmp_path))
    assert_rows(mart_table(spark, str(tmp_path)).read(), published_rows)


def test_rerun_overwrites_sales_fact_and_quarantined_orphans(
    spark, sample_dir, awkward_dir, tmp_path
):
    warehouse.build_sales_fact(spark, sample_dir, str(tmp_path))
    fact_df = warehouse.build_sales_fact(spark, awkward_dir, str(tmp_path))
    assert_job_result(warehouse.build_sales_fact, awkward_dir, fact_df)
    quarantined_df = spark.read.parquet(
        str(tmp_path / "sales_fact/outcome=quarantined")
    )
    orphans_df = orphan_order_lines(spark, awkward_dir).select("version_id")
    assert_rows(
        quarantined_df.select("orphan_line.version_id"), to_row_multiset(orphans_df)
    )
    assert get_parquet_mtimes(
        tmp_path / "sales_fact/outcome=accepted/order_month=2024-02-01"
    )


def test_surrogate_keys_depend_only_on_normalized_sku(spark, tmp_path):
    def generate_keys(dir_name, skus):
        products = [{"product_id": i, "sku": sku} for i, sku in enumerate(skus)]
        source_dir = write_tables(tmp_path / dir_name, product_master=products)
        keys_df = warehouse.product_surrogate_keys(spark, source_dir)
        assert keys_df.count() == len(skus)
        return set(to_row_multiset(keys_df.drop("product_id")))

    sku_key_pairs = generate_keys(
        "many", [None, "  ", "sk-1", " SK-1 ", "\tSK-1", *map(str, range(1000))]
    )
    assert (
        len(sku_key_pairs)
        == len(dict(sku_key_pairs))
        == len({key for _, key in sku_key_pairs})
        == 1003
    )
    assert [sku for sku, key in sku_key_pairs if key == -1] == [None]
    assert generate_keys("few", ["999", "Sk-1"]) < sku_key_pairs


def test_nested_orders_are_exported_as_json_lines(spark, awkward_dir, tmp_path):
    for _ in range(2):
        exported_df = warehouse.export_nested_orders(spark, awkward_dir, str(tmp_path))
    files = (tmp_path / "order_documents").glob("*.json")
    documents = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert all(list(document) == exported_df.columns for document in documents)
    assert_rows(
        exported_df.select("order_id", "line_count"),
        [(document["order_id"], len(document["lines"])) for document in documents],
    )


def test_csv_export_round_trips_through_stdlib_reader_and_matches_manifest(
    spark, tmp_path
):
    statuses = [" NEW ", 'say "no", twice', "two\nlines", "back\\slash\\", "箱"]
    changes = [
        {"change_id": n, "order_id": n, "op": "I", "status": status}
        for n, status in enumerate(statuses)
    ]
    source_dir = write_tables(tmp_path / "source", order_changes=changes)
    manifest_df = warehouse.export_order_csv(spark, source_dir, str(tmp_path))
    assert_rows(manifest_df, [(None, len(statuses), 0)])
    records = []
    for path in (tmp_path / "order_csv").glob("order_month=*/*.csv"):
        with open(path, newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    assert sorted(record["status"] for record in records) == sorted(statuses)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_sample_contains_all_rows_for_ten_percent_of_orders(
    spark, request, tmp_path, folder
):
    source_dir = request.getfixturevalue(folder)
    sampled_df = warehouse.sample_whole_orders(spark, source_dir, str(tmp_path))
    sampled_ids = [row.order_id for row in sampled_df.collect()]
    counts_per_table = []
    for name in ORDER_TABLES:
        source_df = read_table(spark, source_dir, name)
        copy_df = read_table(spark, str(tmp_path / "copy"), name)
        assert_rows(
            copy_df,
            to_row_multiset(source_df.filter(F.col("order_id").isin(sampled_ids))),
        )
        counts_per_table.append(
            Counter(row.order_id for row in source_df.select("order_id").collect())
        )
    assert_rows(
        sampled_df,
        [
            (order_id, *[counts[order_id] for counts in counts_per_table])
            for order_id in sampled_ids
        ],
    )
    population_size = len(set().union(*counts_per_table) - {None})
    assert (
        abs(len(sampled_ids) - population_size / 10)
        <= 1.5 * math.sqrt(population_size) + 1
    )


def test_sampling_depends_only_on_order_id_and_seed(spark, tmp_path):
    def sample_order_ids(order_ids, seed):
        tables = dict.fromkeys(
            ORDER_TABLES, [{"order_id": order_id} for order_id in order_ids]
        )
        source_dir = write_tables(tmp_path / f"{len(order_ids)}-{seed}", **tables)
        sampled_df = warehouse.sample_whole_orders(spark, source_dir, seed=seed)
        return {row.order_id for row in sampled_df.collect()}

    sampled_ids = sample_order_ids(range(1000), seed=42)
    assert sample_order_ids(range(999, 499, -1), seed=42) == {
        order_id for order_id in sampled_ids if order_id >= 500
    }
    assert sample_order_ids(range(1000), seed=43) != sampled_ids


def test_masking_hides_pii_and_preserves_identity_links(spark, awkward_dir, tmp_path):
    warehouse.mask_customer_extracts(spark, awkward_dir, str(tmp_path))
    copy_dir = str(tmp_path / "copy")
    original_df, masked_df = (
        read_table(spark, d, "customer_snapshots") for d in (awkward_dir, copy_dir)
    )
    for column in ("name", "email", "phone"):
        assert (
            masked_df.select(column)
            .intersect(original_df.select(column))
            .dropna()
            .isEmpty()
        )
    identities_df = link_customer_identities(spark, copy_dir)
    assert_job_result(link_customer_identities, awkward_dir, identities_df)


def test_masking_is_deterministic_per_key_and_does_not_leak_key_in_plan(
    spark, awkward_dir, tmp_path
):
    # Dummy key used only in this test.
    key_file = tmp_path / "key"
    key = b"not a real key"
    key_file.write_bytes(key)

    def get_masked_emails(dir_name, **options):
        warehouse.mask_customer_extracts(
            spark, awkward_dir, str(tmp_path / dir_name), **options
        )
        copy_df = read_table(
            spark, str(tmp_path / dir_name / "copy"), "customer_snapshots"
        )
        return to_row_multiset(copy_df.select("email"))

    assert (
        get_masked_emails("a", key_file=str(key_file))
        == get_masked_emails("b", key_file=str(key_file))
        != get_masked_emails("c")
    )
    masked_df = mask_contacts(
        read_table(spark, awkward_dir, "customer_snapshots"), key, 1
    )
    assert key.hex() not in get_executed_plan(masked_df).lower()
