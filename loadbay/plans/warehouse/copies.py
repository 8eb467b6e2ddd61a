"""Sampled and masked copies of the raw tables for non-production use.

Both jobs write to the ``copy`` directory, which other jobs can use as their source.
"""

import secrets
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.text import email_match_key, standard_name, standard_phone
from loadbay.operators.joins import join_dimension
from loadbay.operators.keys import is_sampled
from loadbay.operators.reshape import union_by_name
from loadbay.sinks.outputs import load_full
from loadbay.sinks.workspace import new_scratch_path
from loadbay.sources.tables import read_table

# Maps each order-related table to its row count column in the result.
_ORDER_TABLES = {
    "order_changes": "change_rows",
    "order_lines": "line_rows",
    "payment_messages": "message_rows",
}
_MASKED_FIELDS = ("name", "email", "phone", "postcode")


def sample_whole_orders(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    share: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Write a deterministic sample of orders with all their changes, lines and payments.

    Sampling hashes the order ID, so the same orders are selected from every table without a join.
    Returns each order's row counts.
    """
    target_dir = target_dir or new_scratch_path(spark, "order-sample")
    sample_filter = is_sampled(F.col("order_id"), share, seed)
    row_markers = []
    for table, count_col in _ORDER_TABLES.items():
        sample = read_table(spark, source_dir, table).filter(sample_filter)
        written = load_full(sample, f"{target_dir}/copy/{table}.parquet")
        row_markers.append(written.select("order_id", F.lit(1).alias(count_col)))
    counts = [
        F.count(count_col).alias(count_col) for count_col in _ORDER_TABLES.values()
    ]
    return union_by_name(row_markers).groupBy("order_id").agg(*counts)


def mask_customer_extracts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    min_customers: int = 5,
    key_file: str | None = None,
) -> DataFrame:
    """Copy the customer extracts with names, emails and phone numbers pseudonymised.

    Matching values get the same pseudonym, which preserves record linkage. Postcodes with fewer
    than ``min_customers`` customers are suppressed. IDs and other fields are unchanged, so the copy
    is not anonymised. Returns the non-null count of each masked field per extract.

    Copies made with the same secret ``key_file`` can be linked. By default, a random key is used.
    """
    target_dir = target_dir or new_scratch_path(spark, "masked-customers")
    snapshots = read_table(spark, source_dir, "customer_snapshots")
    key = Path(key_file).read_bytes() if key_file else secrets.token_bytes(32)
    masked = mask_contacts(snapshots, key, min_customers)
    written = load_full(masked, f"{target_dir}/copy/customer_snapshots.parquet")
    non_null_counts = [
        F.count(field).alias(f"{field}_count") for field in _MASKED_FIELDS
    ]
    return written.groupBy("snapshot_date").agg(
        F.count("*").alias("row_count"), *non_null_counts
    )


def mask_contacts(snapshots: DataFrame, key: bytes, min_customers: int) -> DataFrame:
    """Replace valid contact values with keyed hashes, and null out invalid ones and rare postcodes.

    Anyone with the key can run a dictionary attack. The key is passed through a scalar subquery
    because a literal would expose it in query plans and therefore in Spark's event log.
    """
    key_subquery = snapshots.sparkSession.createDataFrame(
        [(key.hex(),)], "secret string"
    ).scalar()

    def hash_with_key(value: Column, length: int) -> Column:
        return F.substring(F.sha2(F.concat("_key", value), 256), 1, length)

    postcode_counts = snapshots.groupBy("postcode").agg(
        F.count_distinct("customer_id").alias("holders")
    )
    masks = {
        "name": hash_with_key(standard_name("name"), 24),
        "email": F.concat(
            hash_with_key(email_match_key("email"), 24), F.lit("@masked.invalid")
        ),
        "phone": F.lpad(
            F.conv(hash_with_key(standard_phone("phone"), 16), 16, 10), 20, "0"
        ),
        "postcode": F.when(F.col("holders") >= min_customers, F.col("postcode")),
    }
    with_key = join_dimension(snapshots, postcode_counts, ["postcode"]).withColumn(
        "_key", key_subquery
    )
    return with_key.withColumns(masks).drop("holders", "_key")
