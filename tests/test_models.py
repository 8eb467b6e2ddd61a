"""Tests for the imputation and anomaly detection jobs, with accuracy measured on held-out rows."""

import math
import random
from decimal import Decimal
from statistics import mean, median, mode

import pytest
from pyspark.sql import functions as F

from loadbay.plans.products.imputation import impute_category, impute_weight
from loadbay.plans.quality import flag_unusual_lines
from loadbay.sources.tables import read_table
from tests.support import assert_rows, to_row_multiset, write_tables


def split_by_role(imputed, products, label_col):
    df = imputed.join(
        products.select("product_id", F.col(label_col).alias("truth")), "product_id"
    )
    rows = df.collect()
    return [
        [row for row in rows if row.role == role]
        for role in ("train", "test", "missing")
    ]


@pytest.mark.parametrize(("scale", "lead"), [("sf0.01", 0.1), ("sf0.1", 0.4)])
def test_category_imputation_beats_majority_class_baseline(
    spark, data_dir, scale, lead
):
    products = read_table(spark, str(data_dir / scale), "product_master")
    train, test, missing = split_by_role(
        impute_category(products), products, "category_id"
    )
    majority_class = mode(row.truth for row in train)
    accuracy = mean(row.predicted_category_id == row.truth for row in test)
    assert accuracy >= mean(row.truth == majority_class for row in test) + lead
    assert all(row.filled_category_id == row.truth for row in train + test)
    assert all(row.filled_category_id == row.predicted_category_id for row in missing)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_weight_imputation_halves_median_baseline_error(spark, data_dir, scale):
    products = read_table(spark, str(data_dir / scale), "product_master")
    train, test, missing = split_by_role(
        impute_weight(products), products, "package.weight_g"
    )
    baseline = median(row.truth for row in train)
    error = median(abs(row.predicted_g / row.truth - 1) for row in test)
    assert error <= median(abs(baseline / row.truth - 1) for row in test) / 2
    assert all(row.filled_g == row.truth for row in train + test)
    assert all(row.filled_g == row.predicted_g for row in missing)


@pytest.mark.parametrize("impute", [impute_category, impute_weight])
def test_predictions_ignore_held_out_labels_case_and_row_order(
    spark, sample_dir, impute
):
    products = read_table(spark, sample_dir, "product_master")
    is_held_out = F.col("product_id") % 5 == 0
    weight = F.when(is_held_out, 7).otherwise(F.col("package.weight_g"))
    altered = products.repartition(3).withColumns(
        {
            "category_id": F.when(is_held_out, -7).otherwise(F.col("category_id")),
            "package": F.col("package").withField("weight_g", weight),
            "name": F.translate("name", "aeiou", "AEIOU"),
        }
    )
    before, after = impute(products), impute(altered)
    prediction_cols = [
        name for name in before.columns if name.startswith(("product", "predicted"))
    ]
    assert_rows(
        after.select(prediction_cols), to_row_multiset(before.select(prediction_cols))
    )


def test_edge_case_products_get_valid_predictions(spark, awkward_dir):
    products = read_table(spark, awkward_dir, "product_master")
    train, test, missing = split_by_role(
        impute_category(products), products, "category_id"
    )
    train_labels = {row.truth for row in train}
    assert all(
        row.predicted_category_id in train_labels for row in train + test + missing
    )
    weights = [row.predicted_g for row in impute_weight(products).collect()]
    assert len(weights) == len(train + test + missing) == products.count()
    assert all(0 < weight < math.inf for weight in weights)


@pytest.mark.parametrize("impute", [impute_category, impute_weight])
def test_prediction_requires_at_least_one_training_row(spark, tmp_path, impute):
    rows = [
        {"product_id": n, "category_id": 1, "package": {"weight_g": 1}} for n in (4, 5)
    ]
    products = read_table(
        spark, write_tables(tmp_path, product_master=rows), "product_master"
    )
    assert_rows(impute(products), [(4, "train", 1, 1), (5, "test", 1, 1)])
    assert_rows(impute(products.filter("product_id = 5")), [(5, "test", None, 1)])


def test_only_injected_anomalies_are_flagged(spark, tmp_path):
    # The order lines and their anomalies are synthetic.
    rng = random.Random(0)
    prices = {1: 2, 2: 500, 3: 40}
    normal = [
        (product, quantity, prices[product] * quantity * rng.uniform(0.9, 1.1), None)
        for product in (1, 2)
        for quantity in rng.choices(range(1, 6), k=100)
    ]
    anomalies = [
        (1, 3, 600, "amount_unit"),
        (2, 1, 5, "amount_unit"),
        (3, 1, 4000, "amount_unit"),
        (2, 1, 15_000, "unit_price"),
        (2, 1, 0, "unit_price"),
        (1, 5000, 10_000, "quantity"),
        (99, 1, 123, None),
    ]
    lines = [
        {"version_id": n, "order_id": n, "line_no": 1, "return_flag": "N"}
        | {
            "product_id": product,
            "quantity": quantity,
            "amount": Decimal(f"{amount:.2f}"),
        }
        for n, (product, quantity, amount, _) in enumerate(normal + anomalies)
    ]
    catalogue = [
        {"product_id": n, "list_price": Decimal(price)} for n, price in prices.items()
    ]
    source_dir = write_tables(tmp_path, order_lines=lines, product_master=catalogue)
    flagged = flag_unusual_lines(spark, source_dir).select("order_id", "reason")
    assert_rows(flagged, [(n, line[-1]) for n, line in enumerate(normal + anomalies)])


def test_100x_amounts_in_sample_are_flagged_with_few_false_positives(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    products = read_table(spark, source_dir, "product_master")
    lines = flag_unusual_lines(spark, source_dir).join(products, "product_id")
    price_ratio = F.try_divide("amount", F.col("quantity") * F.col("list_price"))
    is_flagged = F.col("is_unusual").cast("int")
    recall, false_positive_rate = lines.agg(
        F.avg(F.when(price_ratio > 50, is_flagged)),
        F.avg(F.when(price_ratio.between(0.5, 2), is_flagged)),
    ).first()
    assert recall > 0.95 and false_positive_rate < 0.005


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_every_valid_line_gets_a_score(spark, request, folder):
    scored = flag_unusual_lines(spark, request.getfixturevalue(folder)).collect()
    assert all(
        0 <= row.score < math.inf and row.is_unusual == (row.score > 5)
        for row in scored
    )
