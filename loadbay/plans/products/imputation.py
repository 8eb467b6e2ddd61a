"""Impute missing product attributes with models trained on the rest of the catalogue.

The ``role`` column holds each product's split: ``missing`` if it has no target value, ``test``
if it is held out for evaluation, and ``train`` if it is used to fit the model.
"""

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.text import standard_name
from loadbay.operators.joins import join_dimension
from loadbay.sinks.workspace import materialise
from loadbay.sources.tables import read_table

HOLDOUT_MODULUS = 5
SIZE_COLUMNS = ("length_cm", "width_cm", "height_cm")

_WORD_BUCKETS = 1024
_RIDGE_PENALTY = 0.001
# Clamp predictions to the range of stored weights: 1 g to the maximum integer value.
_LOG_WEIGHT_RANGE = (0.0, 21.4)


def impute_product_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each product's category from its name and brand, and impute missing values."""
    return impute_category(read_table(spark, source_dir, "product_master"))


def impute_product_weight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each package's weight from its dimensions and name, and impute missing values."""
    return impute_weight(read_table(spark, source_dir, "product_master"))


def impute_category(products: DataFrame) -> DataFrame:
    """Impute categories by weighted voting over the brand and name tokens.

    Each token votes for its most frequent category, weighted by that category's squared smoothed
    share, so one discriminative token outweighs several generic ones. The model is a table with
    one row per token, so it scales with the catalogue. Products with no known tokens fall back to
    the most frequent category.
    """
    products = products.withColumn("role", _assign_split(F.isnotnull("category_id")))
    is_train = F.col("role") == "train"
    brand_token = F.concat(F.lit("brand "), "brand")
    tokens = products.withColumn(
        "clue", F.explode(F.array_append(_distinct_tokens("name"), brand_token))
    )
    smoothed_share = F.max("count") / (F.sum("count") + 1)
    # Integer weights make the sum independent of row order, keeping reruns deterministic.
    model = (
        tokens.filter(is_train)
        .groupBy("clue", "category_id")
        .count()
        .groupBy("clue")
        .agg(
            _argmax("category_id", "count").alias("choice"),
            F.ceil(smoothed_share**2 * 1e6).alias("vote"),
        )
    )
    top_categories = (
        join_dimension(tokens, materialise(model, "category-model"), ["clue"], "inner")
        .groupBy("product_id", "choice")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("product_id")
        .agg(_argmax("choice", "votes").alias("elected"))
    )
    category_counts = products.filter(is_train).groupBy("category_id").count()
    prediction = F.coalesce(
        "elected", category_counts.agg(_argmax("category_id", "count")).scalar()
    )
    return (
        products.join(top_categories, "product_id", "left")
        .select(
            "product_id",
            "role",
            prediction.alias("predicted_category_id"),
            "category_id",
        )
        .withColumn(
            "filled_category_id", F.coalesce("category_id", "predicted_category_id")
        )
        .drop("category_id")
    )


def impute_weight(products: DataFrame) -> DataFrame:
    """Impute weights with a ridge regression of log weight on log dimensions and name tokens.

    Weight is volume times density, which is additive in log space, and the name is a proxy for the
    material. Each dimension has a missing-value indicator. The normal equations need only one pass.
    """
    weight = F.col("package.weight_g")
    numeric_features = {}
    for dimension in SIZE_COLUMNS:
        log_dimension = F.log(F.col("package")[dimension])
        numeric_features[f"log_{dimension}"] = F.coalesce(log_dimension, F.lit(0.0))
        numeric_features[f"lacks_{dimension}"] = log_dimension.isNull().cast("double")
    features = products.withColumns(
        {
            "role": _assign_split(weight > 0),
            "words": _distinct_tokens("name"),
            **numeric_features,
        }
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="word_counts", numFeatures=_WORD_BUCKETS
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "word_counts"], outputCol="features"
    )
    examples = assembler.transform(hashing_tf.transform(features))

    train = examples.filter(F.col("role") == "train").withColumn("label", F.log(weight))
    if train.isEmpty():
        scored = examples.withColumn("predicted_g", F.lit(None).cast("double"))
    else:
        regression = LinearRegression(
            solver="normal", regParam=_RIDGE_PENALTY, standardization=False
        )
        min_log_weight, max_log_weight = map(F.lit, _LOG_WEIGHT_RANGE)
        # Round off floating-point noise that depends on task completion order.
        log_weight = F.round(
            F.greatest(F.least("prediction", max_log_weight), min_log_weight), 3
        )
        scored = regression.fit(train).transform(examples)
        scored = scored.withColumn("predicted_g", F.round(F.exp(log_weight), 1))
    imputed_weight = F.when(weight > 0, weight).otherwise(F.col("predicted_g"))
    return scored.select(
        "product_id", "role", "predicted_g", imputed_weight.alias("filled_g")
    )


def _assign_split(has_label: Column) -> Column:
    is_held_out = F.col("product_id") % HOLDOUT_MODULUS == 0
    return (
        F.when(has_label & is_held_out, "test")
        .when(has_label, "train")
        .otherwise("missing")
    )


def _distinct_tokens(text_col: str) -> Column:
    return F.coalesce(
        F.array_distinct(F.split(standard_name(text_col), " ")), F.array()
    )


def _argmax(value_col: str, score_col: str) -> Column:
    """Aggregate to the value with the highest score, breaking ties by the largest value."""
    return F.max(F.struct(score_col, value_col))[value_col]
