"""Detect outliers among order lines that pass rule-based validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.joins import join_dimension
from loadbay.operators.quality import violated_rules
from loadbay.plans.current import LINE_KEY, current_lines
from loadbay.plans.quality.lines import line_rules
from loadbay.sinks.workspace import materialise
from loadbay.sources.tables import read_table

# Minimum sample size for using a product's own quartiles.
MIN_LINES = 8
# Minimum spreads in log10 units. Without them, any change to a low-variance product is an outlier.
MIN_PRICE_SPREAD = 0.1
MIN_QUANTITY_SPREAD = 0.35
# Tolerance in log10 units for treating a price 10x, 100x, ... its baseline as a unit error.
UNIT_TOLERANCE = 0.1

_STANDARD_NORMAL_IQR = 1.349
_MIN_AMOUNT = 0.005


def flag_unusual_lines(
    spark: SparkSession, source_dir: str, threshold: float = 5.0
) -> DataFrame:
    """Score each valid current order line against its product's baseline and flag outliers.

    ``score`` is the larger absolute robust z-score of log unit price and log quantity, measured
    from the median. Lines above ``threshold`` get a ``reason``: ``amount_unit`` for a price that
    is off by a power of ten, otherwise ``unit_price`` or ``quantity``.
    """
    latest_lines = current_lines(read_table(spark, source_dir, "order_lines"))
    valid_lines = latest_lines.filter(violated_rules(line_rules()).isNull())
    lines = materialise(
        valid_lines.select(*LINE_KEY, "version_id", "product_id", "quantity", "amount"),
        "valid-lines",
    )
    baselines = compute_baselines(
        lines, read_table(spark, source_dir, "product_master")
    )
    return score_lines(lines, baselines, threshold)


def compute_baselines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the centre and spread of log unit price and log quantity per product in ``lines``.

    Quartiles are robust to the outliers being detected. Products with too few lines fall back to
    their list price and the global quantity distribution.
    """
    product_stats = lines.groupBy("product_id").agg(
        F.count("*").alias("lines"),
        _robust_stats(_log_price(), MIN_PRICE_SPREAD).alias("own_price"),
        _robust_stats(F.log10("quantity"), MIN_QUANTITY_SPREAD).alias("own_quantity"),
    )
    has_enough_lines = F.col("lines") >= MIN_LINES
    list_price_baseline = F.struct(
        F.coalesce(F.log10("list_price"), "own_price.centre").alias("centre"),
        F.lit(MIN_PRICE_SPREAD).alias("spread"),
    )
    global_quantity_baseline = lines.agg(
        _robust_stats(F.log10("quantity"), MIN_QUANTITY_SPREAD)
    ).scalar()
    return product_stats.join(products, "product_id", "left").select(
        "product_id",
        F.when(has_enough_lines, F.col("own_price"))
        .otherwise(list_price_baseline)
        .alias("price_norm"),
        F.when(has_enough_lines, F.col("own_quantity"))
        .otherwise(global_quantity_baseline)
        .alias("quantity_norm"),
    )


def score_lines(lines: DataFrame, baselines: DataFrame, threshold: float) -> DataFrame:
    """Add ``expected_amount``, ``score``, ``is_unusual`` and ``reason`` to valid lines."""
    price_deviation = _log_price() - F.col("price_norm.centre")
    price_score = F.abs(price_deviation) / F.col("price_norm.spread")
    quantity_deviation = F.log10("quantity") - F.col("quantity_norm.centre")
    quantity_score = F.abs(quantity_deviation) / F.col("quantity_norm.spread")
    is_power_of_ten = F.abs(price_deviation - F.rint(price_deviation)) <= UNIT_TOLERANCE
    reason = (
        F.when(quantity_score > threshold, "quantity")
        .when(
            (price_score > threshold) & is_power_of_ten & (F.col("amount") > 0),
            "amount_unit",
        )
        .when(price_score > threshold, "unit_price")
    )
    expected_amount = F.pow(10.0, "price_norm.centre") * F.col("quantity")
    return join_dimension(lines, baselines, ["product_id"]).select(
        *lines.columns,
        expected_amount.try_cast("decimal(22,2)").alias("expected_amount"),
        F.greatest(price_score, quantity_score).alias("score"),
        reason.isNotNull().alias("is_unusual"),
        reason.alias("reason"),
    )


def _log_price() -> Column:
    return F.log10(F.greatest("amount", F.lit(_MIN_AMOUNT)) / F.col("quantity"))


def _robust_stats(value: Column, min_spread: float) -> Column:
    """Aggregate to the median (``centre``) and an IQR-based standard deviation (``spread``)."""
    quartiles = F.percentile_approx(value, [0.25, 0.5, 0.75], 1000)
    spread = (quartiles[2] - quartiles[0]) / _STANDARD_NORMAL_IQR
    return F.struct(
        quartiles[1].alias("centre"),
        F.greatest(spread, F.lit(min_spread)).alias("spread"),
    )
