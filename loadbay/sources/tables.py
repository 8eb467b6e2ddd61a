"""Parquet table readers with schema validation."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.errors import SchemaMismatchError
from loadbay.sources.schemas import ARRIVAL_COLUMNS, SCHEMAS


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a landing table from the file or directory ``<name>.parquet``."""
    return read_parquet(spark, f"{source_dir}/{name}.parquet", SCHEMAS[name])


def read_feed(
    spark: SparkSession, source_dir: str, name: str, since: str | None
) -> DataFrame:
    """Read the feed rows that arrived after ``since``. Some older rows may also be returned."""
    options = row_group_skip_options(
        spark, ARRIVAL_COLUMNS[name], since, margin=-timedelta.resolution
    )
    return read_parquet(spark, f"{source_dir}/{name}.parquet", SCHEMAS[name], **options)


def row_group_skip_options(
    spark: SparkSession,
    column: str,
    timestamp: str | None,
    margin: timedelta = timedelta(0),
) -> dict[str, str]:
    """Return reader options that skip row groups entirely before ``timestamp - margin``.

    Spark reports a ``timestamp_ntz`` filter as pushed down but never passes it to Parquet, causing
    a full scan. These options set the Parquet predicate directly. Callers must still filter rows.
    """
    if timestamp is None:
        return {}
    since_epoch = datetime.fromisoformat(timestamp) - datetime(1970, 1, 1) - margin
    min_micros = since_epoch // timedelta.resolution
    # Py4J would pass a value that fits in 32 bits as an Integer instead of a Long.
    min_micros = min_micros if abs(min_micros) > 2**31 else -(2**32)
    apache = spark.sparkContext._jvm.org.apache
    filter_api = apache.parquet.filter2.predicate.FilterApi
    hadoop_conf = apache.hadoop.conf.Configuration(False)
    predicate = filter_api.gtEq(filter_api.longColumn(column), min_micros)
    apache.parquet.hadoop.ParquetInputFormat.setFilterPredicate(hadoop_conf, predicate)
    # Page index filtering would drop every row if the query did not read the column.
    hadoop_conf.setBoolean("parquet.filter.columnindex.enabled", False)
    return {entry.getKey(): entry.getValue() for entry in hadoop_conf.iterator()}


def read_parquet(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Read the declared columns by name, raising if any is missing or has the wrong type.

    By default, Spark would fill a missing column with nulls. Extra columns are ignored, so a
    source can add columns without breaking its readers.
    """
    df = spark.read.options(**options).parquet(path)
    expected_types = column_types(StructType.fromDDL(schema))
    actual_types = column_types(df.schema)
    mismatches = [
        f"column {name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{path}: {'; '.join(mismatches)}")
    return df.select(*expected_types)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty, so joins to it are eliminated."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).filter(F.lit(False))


def column_types(schema: StructType) -> dict[str, str]:
    """Map each column name to its data type, ignoring nullability."""
    return {field.name: field.dataType.simpleString() for field in schema}
