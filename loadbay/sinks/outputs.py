"""Outputs that are overwritten on every run, stored as plain folders that any tool can read."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# RFC 4180 dialect: embedded quotes are doubled and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def load_full(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite an entire Parquet table with ``rows`` and read it back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def load_with_quarantine(
    rows: DataFrame, is_rejected: Column, path: str, partition_by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Write the accepted and quarantined rows, and read them back as two DataFrames.

    They are stored in the ``outcome=accepted`` and ``outcome=quarantined`` partitions of ``path``.
    A single write produces both, so the input is computed once and both come from the same run.
    """
    routed_df = rows.withColumn(
        "outcome", F.when(is_rejected, QUARANTINED).otherwise(ACCEPTED)
    )
    stored_df = load_full(routed_df, path, ["outcome", *partition_by])
    return (
        stored_df.filter(F.col("outcome") == ACCEPTED).drop("outcome"),
        stored_df.filter(F.col("outcome") == QUARANTINED).drop("outcome"),
    )


def export_json_lines(rows: DataFrame, path: str, schema: str) -> DataFrame:
    """Write the rows as JSON Lines and read them back using ``schema``."""
    rows.write.mode("overwrite").json(path, ignoreNullFields=False)
    return rows.sparkSession.read.schema(schema).json(path, mode="FAILFAST")


def export_delimited(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write CSV files with a header and read them back. Empty strings are read as null."""
    output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
    writer = output_df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **_CSV_OPTIONS
    )
    writer.partitionBy(*partition_by).csv(path)
    reader = rows.sparkSession.read.schema(rows.schema).options(**_CSV_OPTIONS)
    return reader.csv(path, mode="FAILFAST", multiLine=True)


def export_text_lines(rows: DataFrame, column: str, path: str) -> None:
    """Write the non-null values of a column to text files, one per line.

    Readers strip a byte order mark (BOM) at the start of a file, so values that start with one
    are prefixed with an empty line.
    """
    line = F.col(column)
    bom_safe_line = F.when(
        line.startswith(_BYTE_ORDER_MARK), F.concat(F.lit("\n"), line)
    )
    rows.filter(line.isNotNull()).select(bom_safe_line.otherwise(line)).write.mode(
        "overwrite"
    ).text(path)
