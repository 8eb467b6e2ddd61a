"""Helpers for building small tables and comparing results."""

import contextlib
import io
import math
import shutil
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from loadbay.errors import StaleFilesError
from loadbay.jobs import Job, get_equivalent_sql
from loadbay.sources.schemas import SCHEMAS


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def make_arrow_table(schema: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Columns omitted from a mapping are null."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(fields.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, fields)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Build a DataFrame from a DDL schema and rows."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_tables(source_dir: Path, **tables: Iterable[tuple | Mapping]) -> str:
    """Write source tables as Parquet using their declared schemas, and return the directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run SQL in an in-process DuckDB, with each table in `source_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def to_row_multiset(result: DataFrame | pa.Table) -> Counter:
    """Convert the rows to a multiset of tuples, treating NaN values as equal."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return Counter(
        zip(*[map(_to_hashable, column.to_pylist()) for column in table.columns])
    )


def assert_rows(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the result contains exactly the expected rows, in any order."""
    actual_rows = to_row_multiset(result)
    expected_rows = Counter(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"


def assert_matches_sql(result: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that the result has the same columns, types and rows as the SQL query's output."""
    expected = run_sql(source_dir, sql)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result.schema.simpleString() == schema.simpleString(), schema.simpleString()
    assert_rows(result, to_row_multiset(expected))


def assert_job_result(job: Job, source_dir: str, result: DataFrame) -> None:
    """Assert that the result matches the output of the job's equivalent SQL."""
    assert_matches_sql(result, source_dir, get_equivalent_sql(job))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final plan after adaptive query execution."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("\n+- == Initial Plan ==")[0]


def get_parquet_mtimes(root_dir: Path | str) -> dict[Path, int]:
    """Return the modification time of every Parquet part file under `root_dir`."""
    paths = Path(root_dir).rglob("part-*.parquet")
    return {path: path.stat().st_mtime_ns for path in paths}


def run_with_manual_cleanup(job: Job, *args, **kwargs) -> DataFrame:
    """Run a job, deleting any stale directories it reports and retrying, as a table owner would."""
    while True:
        try:
            return job(*args, **kwargs)
        except StaleFilesError as error:
            for stale_dir in error.folders:
                shutil.rmtree(stale_dir)


def count_rows_on_disk(root_dir: Path | str) -> int:
    """Count rows in all Parquet part files under `root_dir`, including unreferenced files."""
    return sum(pq.read_metadata(path).num_rows for path in get_parquet_mtimes(root_dir))


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and count the rows that its Spark tasks read from files and caches."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    status_store = context._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(status_store.lastStageAttempt(stage).inputRecords() for stage in stages)


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value
