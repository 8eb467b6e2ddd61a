"""Schema evolution for source files whose layout has changed over time."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.errors import SchemaMismatchError
from loadbay.sources.tables import column_types


@dataclass(frozen=True)
class Layout:
    """A schema version. ``modernise`` renames and converts its columns to the latest schema."""

    number: int
    schema: str
    modernise: Callable[[DataFrame], DataFrame] = lambda df: df


def read_delivery(
    spark: SparkSession, path: str, layouts: Sequence[Layout]
) -> DataFrame:
    """Read Parquet files, migrate them to the last of ``layouts`` and add a ``layout`` column.

    The source layout is detected from the column names and types in the Parquet footers, ignoring
    column order. Columns missing from that layout are filled with nulls.
    """
    source_df = spark.read.option("mergeSchema", True).parquet(path)
    source_types = column_types(source_df.schema)
    for layout in layouts:
        if column_types(StructType.fromDDL(layout.schema)) == source_types:
            migrated_df = layout.modernise(source_df)
            target_columns = [
                (
                    F.col(field.name)
                    if field.name in migrated_df.columns
                    else F.lit(None)
                )
                .cast(field.dataType)
                .alias(field.name)
                for field in StructType.fromDDL(layouts[-1].schema)
            ]
            return migrated_df.select(
                *target_columns, F.lit(layout.number).alias("layout")
            )
    raise SchemaMismatchError(
        f"{path} fits no declared layout: {source_df.schema.simpleString()}"
    )
