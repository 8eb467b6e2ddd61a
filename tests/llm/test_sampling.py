"""The size, balance and stability of training samples."""

from pyspark.sql import functions as F

from loadbay.llm.columns import uniform
from loadbay.llm.sampling import bounded_sample
from tests.support import assert_rows


def test_unstratified_sample_selects_smallest_random_keys_without_join(spark, capsys):
    df = spark.range(5_000, numPartitions=3)
    sample = bounded_sample(df, 40)
    expected = df.orderBy(uniform(F.struct("id"), "training sample")).limit(40)
    assert sorted(sample.collect()) == sorted(expected.collect())
    sample.explain()
    assert "Join" not in capsys.readouterr().out


def test_stratified_sample_balances_skewed_strata(spark):
    df = spark.range(5_000).withColumn("kind", F.when(F.col("id") < 50, "rare"))
    sample = bounded_sample(df, 40, F.col("kind"))
    assert_rows(sample.groupBy("kind").count(), [("rare", 20), (None, 20)])


def test_empty_input_returns_empty_sample(spark):
    assert bounded_sample(spark.range(0), 40).collect() == []
