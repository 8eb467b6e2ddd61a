"""Uniqueness and referential integrity checks for the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.text import normalise_code, empty_to_null
from loadbay.operators.quality import foreign_key_counts, unique_key_counts
from loadbay.operators.reshape import union_by_name
from loadbay.sources.tables import read_table

# Foreign keys as (child table, column, parent table). The column has the same name in both tables.
FOREIGN_KEYS = (
    ("order_lines", "order_id", "order_changes"),
    ("payment_messages", "order_id", "order_changes"),
    ("order_lines", "product_id", "product_master"),
    ("event_feed", "product_id", "product_master"),
    ("order_changes", "customer_id", "customer_snapshots"),
    ("event_feed", "customer_id", "customer_snapshots"),
    ("product_master", "category_id", "product_categories"),
)
# Business keys as (table, key columns, metadata columns that change with every delivery).
UNIQUE_KEYS = (
    ("event_feed", ["event_id"], []),
    ("order_changes", ["change_id"], []),
    ("order_lines", ["version_id"], []),
    ("payment_messages", ["queue_name", "queue_offset"], ["message_id", "received_at"]),
    ("customer_snapshots", ["snapshot_date", "customer_id"], ["row_id"]),
    ("product_master", ["sku"], ["product_id"]),
    ("fx_rates", ["currency", "rate_date"], ["rate_id"]),
)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null and dangling values for each foreign key in the raw tables."""
    table_names = {
        name for child, _, parent in FOREIGN_KEYS for name in (child, parent)
    }
    tables = {name: read_table(spark, source_dir, name) for name in table_names}
    return union_by_name(
        foreign_key_counts(tables[child], tables[parent], key).select(
            F.lit(f"{child}.{key}").alias("relation"), "*"
        )
        for child, key, parent in FOREIGN_KEYS
    )


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count duplicate business keys, distinguishing exact duplicates from conflicting rows.

    Rows conflict if they differ in any column other than delivery IDs and timestamps. SKUs are
    trimmed and compared case-insensitively.
    """
    counts = []
    for table, key_cols, metadata_cols in UNIQUE_KEYS:
        df = read_table(spark, source_dir, table).drop(*metadata_cols)
        if "sku" in key_cols:
            df = df.withColumn("sku", empty_to_null(normalise_code("sku")))
        key_label = F.lit(f"{table}({', '.join(key_cols)})").alias("business_key")
        counts.append(
            unique_key_counts(df, key_cols, df.drop(*key_cols).columns).select(
                key_label, "*"
            )
        )
    return union_by_name(counts)
