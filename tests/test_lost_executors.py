"""Tests that multi-step jobs recover from executor loss."""

import pytest
from pyspark.sql import DataFrameWriter

from loadbay.jobs import JOBS
from tests.support import assert_job_result


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and all cached blocks."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name",
    ["link_customer_identities", "resolve_product_successors", "merge_order_changes"],
)
def test_job_recovers_from_executor_loss_before_each_write(
    spark, awkward_dir, monkeypatch, name
):
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(writer, *args, **kwargs):
        simulate_executor_loss(spark)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    result = JOBS[name](spark, awkward_dir)
    simulate_executor_loss(spark)
    assert_job_result(JOBS[name], awkward_dir, result)
