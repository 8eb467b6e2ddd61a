"""Row-level cleaning of customer records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.parsing import parse_date, parse_money, parse_yes_no
from loadbay.functions.text import (
    blank_to_null,
    normalise_code,
    standard_code,
    standard_email,
    standard_name,
    standard_phone,
)
from loadbay.operators.joins import join_dimension
from loadbay.operators.reshape import union_by_name
from loadbay.plans.current import UNKNOWN
from loadbay.sources.tables import read_table

# Maps each typed column to its raw source column and parser.
_TYPED_FIELDS = {
    "balance": ("balance_text", parse_money),
    "signup_date": ("signup_text", parse_date),
    "opt_in": ("opt_in_text", parse_yes_no),
}


def type_customer_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse snapshot text fields into typed columns, counting non-blank values that fail."""
    parsed = read_table(spark, source_dir, "customer_snapshots").withColumns(
        {
            name: parse(F.trim(raw_col))
            for name, (raw_col, parse) in _TYPED_FIELDS.items()
        }
    )
    parse_failures = [
        (blank_to_null(raw_col).isNotNull() & F.isnull(name)).cast("int")
        for name, (raw_col, _) in _TYPED_FIELDS.items()
    ]
    return parsed.select(
        "row_id",
        "customer_id",
        F.col("snapshot_date").alias("as_of"),
        *_TYPED_FIELDS,
        sum(parse_failures).alias("failed_fields"),
    )


def standardise_customer_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardise names, emails, phones and country codes; invalid values become null."""
    return standardise_contacts(read_table(spark, source_dir, "customer_snapshots"))


def standardise_contacts(customers: DataFrame) -> DataFrame:
    """Return ``row_id`` and the standardised contact fields. The transformation is idempotent."""
    return customers.select(
        "row_id",
        standard_name("name").alias("name"),
        standard_email("email").alias("email"),
        standard_phone("phone").alias("phone"),
        standard_code("country_code").alias("country_code"),
    )


def lookup_customer_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich customers with country and sales region, defaulting missing values to ``UNKNOWN``."""
    customers = read_table(spark, source_dir, "customer_snapshots").withColumn(
        "country_code", normalise_code("country_code")
    )
    countries = read_table(spark, source_dir, "countries").withColumn(
        "matched", F.lit(True)
    )
    defaults = {"matched": False} | dict.fromkeys(
        ["country_name", "sales_region", "segment"], UNKNOWN
    )
    enriched = join_dimension(customers, countries, ["country_code"])
    return enriched.select("row_id", "customer_id", *defaults).fillna(defaults)


def union_business_partners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union customers and suppliers under a common schema, without deduplicating."""
    customers = read_table(spark, source_dir, "customer").select(
        F.lit("customer").alias("partner_type"),
        F.col("c_custkey").alias("partner_id"),
        F.col("c_name").alias("name"),
        F.col("c_nationkey").alias("nation_key"),
        F.col("c_acctbal").alias("balance"),
        F.col("c_mktsegment").alias("segment"),
    )
    suppliers = read_table(spark, source_dir, "supplier").select(
        F.lit("supplier").alias("partner_type"),
        F.col("s_suppkey").alias("partner_id"),
        F.col("s_name").alias("name"),
        F.col("s_nationkey").alias("nation_key"),
        F.col("s_acctbal").alias("balance"),
    )
    return union_by_name([customers, suppliers])
