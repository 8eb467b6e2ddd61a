"""The nightly load: from raw feeds through staging tables to the monthly revenue mart.

Under the target directory, ``runs/<number>`` holds a run's staging tables, quarantine and journal,
and ``revenue_mart`` is the published table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.errors import CheckFailed
from loadbay.functions.dates import truncate_to_month
from loadbay.functions.money import REVENUE_TOTAL_TYPE, apply_discount, sum_or_zero
from loadbay.functions.text import normalise_code, concat_matching_names
from loadbay.operators.joins import join_dimension
from loadbay.plans.current import (
    CANCELLED,
    UNKNOWN,
    current_lines,
    get_latest_customers,
    get_active_orders,
)
from loadbay.sinks.journal import RunJournal
from loadbay.sinks.outputs import ACCEPTED, load_full, load_with_quarantine
from loadbay.sinks.versioned import VersionedTable
from loadbay.sinks.workspace import new_scratch_path
from loadbay.sources.tables import read_table

_MART_SCHEMA = """
    order_month date, sales_region string, segment string, order_count bigint, line_count bigint,
    revenue decimal(38,4)
"""
# The columns that later stages read from each staging table.
_STAGING_SCHEMAS = {
    "orders": "order_id bigint, customer_id bigint, order_date date, is_cancelled boolean",
    "customers": "customer_id bigint, sales_region string, segment string",
    "lines": """
        order_id bigint, amount decimal(12,2), discount decimal(4,2), is_cancelled boolean,
        outcome string
    """,
}


def nightly_warehouse_load(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Stage and validate the feeds, then publish revenue by month, sales region and segment.

    Resumes an interrupted run at its first incomplete stage, or starts a new run if the last one
    completed. Readers see the previous version of the mart until the new one passes validation.
    """
    return NightlyLoad(
        spark, source_dir, target_dir or new_scratch_path(spark, "warehouse")
    ).run()


def mart_table(spark: SparkSession, target_dir: str) -> VersionedTable:
    """Return the versioned table for the published revenue mart."""
    return VersionedTable(spark, f"{target_dir}/revenue_mart", _MART_SCHEMA)


class NightlyLoad:
    """A single run of the nightly load. Each stage returns row counts for the run journal."""

    def __init__(self, spark: SparkSession, source_dir: str, target_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.mart = mart_table(spark, target_dir)
        self.journal = RunJournal.resume_or_begin(
            spark, f"{target_dir}/runs", last_stage="mart"
        )

    def run(self) -> DataFrame:
        """Run the incomplete stages and return the mart."""
        self.journal.run_once("orders", self.stage_orders)
        self.journal.run_once("lines", self.stage_lines)
        self.journal.run_once("customers", self.stage_customers)
        self.journal.run_once("mart", self.publish_mart)
        return self.mart.read()

    def stage_orders(self) -> dict[str, int]:
        """Stage the active orders."""
        orders = get_active_orders(self._source("order_changes")).select(
            "order_id",
            "customer_id",
            "order_date",
            "status",
            F.col("status").eqNullSafe(CANCELLED).alias("is_cancelled"),
        )
        return {"staged": load_full(orders, self._staging_dir("orders")).count()}

    def stage_lines(self) -> dict[str, int]:
        """Stage current lines, quarantining orphans and those with invalid amounts or discounts."""
        orders = self._staged("orders").select("order_id", "is_cancelled")
        lines = join_dimension(
            current_lines(self._source("order_lines")), orders, ["order_id"]
        )
        quarantine_rules = {
            "order": F.isnull("is_cancelled"),
            "amount": F.isnull("amount") | (F.col("amount") < 0),
            "discount": ~F.col("discount").between(0, 1),
        }
        validated = lines.withColumn("reasons", concat_matching_names(quarantine_rules))
        accepted, quarantined = load_with_quarantine(
            validated, F.isnotnull("reasons"), self._staging_dir("lines")
        )
        return {"staged": accepted.count(), "quarantined": quarantined.count()}

    def stage_customers(self) -> dict[str, int]:
        """Stage each customer's latest segment, country and sales region."""
        latest_customers = get_latest_customers(
            self._source("customer_snapshots")
        ).select(
            "customer_id",
            "segment",
            normalise_code("country_code").alias("country_code"),
        )
        customers = join_dimension(
            latest_customers, self._source("countries"), ["country_code"]
        )
        return {"staged": load_full(customers, self._staging_dir("customers")).count()}

    def publish_mart(self) -> dict[str, int]:
        """Write a new mart version and publish it only after validating it against staging."""
        self.mart.overwrite(self.build_mart(), check=self._check_mart)
        return {"published": self.mart.read().count()}

    def build_mart(self) -> DataFrame:
        """Build the mart, aggregating lines per order before joining to avoid double counting."""
        order_totals = self._billable_lines().groupBy("order_id").agg(*_line_totals())
        orders = order_totals.join(self._staged("orders"), "order_id")
        return (
            join_dimension(orders, self._staged("customers"), ["customer_id"])
            .fillna(UNKNOWN, ["sales_region", "segment"])
            .groupBy(
                truncate_to_month("order_date").alias("order_month"),
                "sales_region",
                "segment",
            )
            .agg(F.count("*").alias("order_count"), *_line_totals())
        )

    def _check_mart(self, mart: DataFrame) -> None:
        expected = self._billable_lines().agg(*_line_totals()).first()
        actual = mart.agg(*_line_totals()).first()
        if actual != expected:
            raise CheckFailed(
                f"the mart holds {actual.asDict()} but staging {expected.asDict()}"
            )

    def _billable_lines(self) -> DataFrame:
        lines = self._staged("lines").filter(
            (F.col("outcome") == ACCEPTED) & ~F.col("is_cancelled")
        )
        revenue = apply_discount(F.col("amount"), "discount")
        return lines.select(
            "order_id", F.lit(1).alias("line_count"), revenue.alias("revenue")
        )

    def _source(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def _staging_dir(self, name: str) -> str:
        return f"{self.journal.path}/staging/{name}"

    def _staged(self, name: str) -> DataFrame:
        return self.spark.read.schema(_STAGING_SCHEMAS[name]).parquet(
            self._staging_dir(name)
        )


def _line_totals() -> list[Column]:
    return [
        F.sum("line_count").alias("line_count"),
        sum_or_zero("revenue", REVENUE_TOTAL_TYPE).alias("revenue"),
    ]
