"""Entity resolution: finding the accounts that belong to the same customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.text import (
    blank_to_null,
    email_match_key,
    standard_name,
    standard_phone,
)
from loadbay.operators.components import connected_components
from loadbay.operators.joins import join_dimension
from loadbay.operators.similarity import find_similar_records
from loadbay.plans.current import get_latest_customers
from loadbay.sinks.workspace import materialise
from loadbay.sources.tables import read_table

SURVIVORSHIP_FIELDS = ("name", "phone", "segment")


def link_customer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts that are transitively linked by shared emails or phone numbers.

    The ``identity_id`` is the lowest ``customer_id`` in the group.
    """
    snapshots = read_table(spark, source_dir, "customer_snapshots")
    components = materialise(
        connected_components(_build_shared_contact_edges(snapshots)), "identities"
    )
    identities = components.groupBy("component").agg(
        F.min("node").alias("identity_id"), F.count("*").alias("identity_size")
    )
    members = join_dimension(components, identities, ["component"]).withColumnRenamed(
        "node", "customer_id"
    )
    accounts = snapshots.select("customer_id").distinct()
    return accounts.join(members, "customer_id", "left").select(
        "customer_id",
        F.coalesce("identity_id", "customer_id").alias("identity_id"),
        F.coalesce("identity_size", F.lit(1)).alias("identity_size"),
    )


def _build_shared_contact_edges(snapshots: DataFrame) -> DataFrame:
    """Link each account to the lowest ID sharing its email or phone, avoiding all-pairs edges."""
    raw_contacts = snapshots.select("customer_id", "email", "phone").distinct()
    contact = F.explode(
        F.array(email_match_key("email"), standard_phone("phone"))
    ).alias("contact")
    contacts = materialise(
        raw_contacts.select("customer_id", contact).dropna(), "contacts"
    )
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(
            F.min("customer_id").alias("lowest"), F.max("customer_id").alias("highest")
        )
        .filter(F.col("lowest") < F.col("highest"))
    )
    return join_dimension(contacts, shared_contacts, ["contact"], "inner").select(
        "customer_id", "lowest"
    )


def similar_customer_pairs(
    spark: SparkSession, source_dir: str, max_distance: int = 2
) -> DataFrame:
    """Return all customer pairs with the same postcode and names within ``max_distance`` edits."""
    candidates = (
        get_latest_customers(read_table(spark, source_dir, "customer_snapshots"))
        .select("customer_id", "postcode", standard_name("name").alias("name"))
        .filter(F.isnotnull("name") & (F.col("postcode") != ""))
    )
    pairs = find_similar_records(
        materialise(candidates, "names"),
        "customer_id",
        "postcode",
        "name",
        max_distance,
    )
    return pairs.withColumnsRenamed({"id_a": "customer_id_a", "id_b": "customer_id_b"})


def merge_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge accounts with the same email, keeping the latest non-blank value of each field."""
    customers = get_latest_customers(
        read_table(spark, source_dir, "customer_snapshots")
    )
    recency = F.struct("snapshot_date", "row_id")
    latest_values = [
        F.max_by(field, F.when(blank_to_null(field).isNotNull(), recency)).alias(field)
        for field in SURVIVORSHIP_FIELDS
    ]
    fallback_key = F.when(F.isnull("email"), F.col("customer_id"))
    groups = customers.withColumn("email", email_match_key("email")).groupBy(
        "email", fallback_key
    )
    merged = groups.agg(
        F.min("customer_id").alias("survivor_id"),
        F.count("*").alias("account_count"),
        *latest_values
    )
    return merged.select("survivor_id", "account_count", "email", *SURVIVORSHIP_FIELDS)
