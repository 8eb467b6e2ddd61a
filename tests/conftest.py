import itertools
import os
import sys
from pathlib import Path

import pytest

from loadbay.session import build_session
from loadbay.sinks.folders import Folder
from loadbay.sources.schemas import SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.support import SimulatedCrash, write_tables

# Without its native library, Hadoop spawns subprocesses to create and rename local files.
LOCAL_FILE_SYSTEM_SETTINGS = {}
if sys.platform == "linux":
    LOCAL_FILE_SYSTEM_SETTINGS["spark.driver.extraJavaOptions"] = (
        "-Djdk.lang.Process.launchMechanism=VFORK"
    )
# The same plans run repeatedly across sessions, so cache the generated code to compile it once.
CODEGEN_CACHE_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "10000",
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            **LOCAL_FILE_SYSTEM_SETTINGS,
            **CODEGEN_CACHE_SETTINGS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The root directory of the sample landing folders."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.fixture
def cluster_like(spark):
    """A session that plans small tables as large, with no auto-broadcast and low skew thresholds."""
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.files.minPartitionNum": "8",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@pytest.fixture
def stop_before(monkeypatch):
    """Simulate a crash before ``publish_record`` calls whose 1-based index matches a predicate."""
    original_publish = Folder.publish_record

    def inject_crash(should_crash) -> None:
        call_counter = itertools.count(1)

        def publish_or_crash(folder, name, record):
            if should_crash(next(call_counter)):
                raise SimulatedCrash
            original_publish(folder, name, record)

        monkeypatch.setattr(Folder, "publish_record", publish_or_crash)

    return inject_crash
