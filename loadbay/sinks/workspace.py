"""Scratch storage for intermediate results that must survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loadbay.errors import JobError
from loadbay.session import is_single_machine, preferring
from loadbay.sinks.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_dir: ContextVar[str | None] = ContextVar("scratch_dir", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the active ``scratch_space``, or else in the application's folder."""
    app_dir = f"{get_shared_folder(spark)}/loadbay-{spark.sparkContext.applicationId}"
    return f"{_scratch_dir.get() or app_dir}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a temporary folder that is deleted on exit.

    A job's result may still read from that folder, so it must be consumed inside the block.
    """
    shared_folder = Folder(spark, get_shared_folder(spark))
    name = shared_folder.new_child("loadbay-scratch-")
    token = _scratch_dir.set(f"{shared_folder.path}/{name}")
    try:
        yield
    finally:
        _scratch_dir.reset(token)
        shared_folder.remove_if_own(name)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(spark):
        raise JobError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_temp_dir()


def materialise(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to scratch storage and read them back to truncate their lineage.

    Unlike a checkpoint, the Parquet copy has size statistics and supports column pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialise_with_count(
    rows: DataFrame, label: str, condition: Column
) -> tuple[DataFrame, int]:
    """Materialise the rows and count those matching ``condition`` in the same pass."""
    observation = Observation()
    stored_df = materialise(
        rows.observe(observation, F.count_if(condition).alias("rows")), label
    )
    return stored_df, observation.get["rows"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the rows until the context exits. Lost cache blocks are recomputed."""
    # Spark would otherwise cache one block per shuffle partition, even for very few rows.
    aqe_settings = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    with preferring(rows.sparkSession, aqe_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@functools.cache
def _local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="loadbay-")
