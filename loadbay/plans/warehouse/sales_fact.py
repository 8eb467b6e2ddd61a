"""Sales fact table at order line grain."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.dates import date_key, truncate_to_month
from loadbay.functions.money import apply_discount, null_to_zero
from loadbay.operators.joins import join_dimension
from loadbay.operators.keys import UNKNOWN_KEY
from loadbay.plans.current import LINE_KEY, current_lines, get_active_orders
from loadbay.session import preferring, shuffle_partitions
from loadbay.sinks.outputs import load_with_quarantine
from loadbay.sinks.workspace import new_scratch_path
from loadbay.sources.tables import read_table

ORDER_FEEDS = ("order_changes", "order_lines")
FACT_MONEY_TYPE = "decimal(18,2)"
# Orders with at most this many rows in the line feed are too small to cause data skew.
SMALL_ORDER_ROWS = 1_000

_DIMENSION_TABLES = {"customer": "customer_snapshots", "product": "product_master"}
_DIMENSION_KEYS = ("date_key", "customer_key", "product_key")
_ORDER_HEADER_COLUMNS = ("status", "customer_id", "customer_key", "order_date")
# Radix sort reserves extra memory per row when sorting by one integer, as the product join does.
_LOW_MEMORY_SORT_SETTINGS = {"spark.sql.sort.enableRadixSort": "false"}


def build_sales_fact(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write one fact row per current line of an active order, partitioned by order month.

    Missing or unknown dates, customers and products get the key -1, so dimension joins drop no
    sales. Lines without an active order are quarantined with their full source record.
    The fact table is written to ``sales_fact/outcome=accepted``, next to ``outcome=quarantined``.
    """
    target_dir = target_dir or new_scratch_path(spark, "sales-fact")
    changes, lines = (read_table(spark, source_dir, feed) for feed in ORDER_FEEDS)
    fact_rows = build_sales_fact_rows(
        changes, lines, source_dir, _is_large_order(lines)
    )
    with preferring(spark, _LOW_MEMORY_SORT_SETTINGS):
        fact, _ = load_with_quarantine(
            fact_rows.drop("customer_id", "product_id").hint(
                "rebalance", "order_month"
            ),
            F.isnotnull("orphan_line"),
            f"{target_dir}/sales_fact",
            ["order_month"],
        )
    return fact.drop("order_month", "orphan_line")


def build_sales_fact_rows(
    changes: DataFrame,
    line_versions: DataFrame,
    source_dir: str,
    is_skewed: Column | None = None,
) -> DataFrame:
    """Build one fact row per current line, looking up dimension keys in ``source_dir``.

    For lines without an active order, ``orphan_line`` holds the source record.

    ``is_skewed`` is a predicate on ``order_id`` that selects orders whose lines must be spread
    across partitions; it defaults to all orders. The rest are partitioned by ``order_id``, so line
    deduplication and the header join share one shuffle. Both paths produce the same rows.
    """
    spark = changes.sparkSession
    is_skewed = F.lit(True) if is_skewed is None else is_skewed
    orders = join_dimension(
        get_active_orders(changes),
        members(spark, source_dir, "customer"),
        ["customer_id"],
    )
    headers = orders.select(
        "order_id", *_ORDER_HEADER_COLUMNS, F.lit(True).alias("is_live")
    )

    regular_lines = current_lines(
        line_versions.filter(~is_skewed).repartition("order_id")
    )
    skewed_lines = current_lines(line_versions.filter(is_skewed))
    # Compute headers in a separate stage so the tasks that sort lines hold no customer data.
    regular_lines = join_dimension(
        regular_lines, headers.hint("rebalance", "order_id"), ["order_id"], plain=True
    )
    skewed_lines = join_dimension(skewed_lines, headers.filter(is_skewed), ["order_id"])

    # Only orphan lines keep their full source record in downstream shuffles.
    net_amount = apply_discount(F.col("amount"), "discount").cast(FACT_MONEY_TYPE)
    sales = regular_lines.unionByName(skewed_lines).select(
        *LINE_KEY,
        *_ORDER_HEADER_COLUMNS,
        "product_id",
        "quantity",
        net_amount.alias("net_amount"),
        (net_amount * null_to_zero("tax")).cast(FACT_MONEY_TYPE).alias("tax_amount"),
        F.when(F.isnull("is_live"), F.struct(*line_versions.columns)).alias(
            "orphan_line"
        ),
    )
    with_product_key = join_dimension(
        sales, members(spark, source_dir, "product"), ["product_id"], plain=True
    )
    return with_product_key.withColumn("date_key", date_key("order_date")).select(
        *LINE_KEY,
        *[F.coalesce(key, F.lit(UNKNOWN_KEY)).alias(key) for key in _DIMENSION_KEYS],
        "status",
        "quantity",
        "net_amount",
        "tax_amount",
        truncate_to_month("order_date").alias("order_month"),
        "customer_id",
        "product_id",
        "orphan_line",
    )


def members(spark: SparkSession, source_dir: str, dimension: str) -> DataFrame:
    """Return the ID and key of each member of the ``customer`` or ``product`` dimension."""
    ids = read_table(spark, source_dir, _DIMENSION_TABLES[dimension]).select(
        f"{dimension}_id"
    )
    ids = ids.distinct() if dimension == "customer" else ids
    return ids.withColumn(f"{dimension}_key", F.col(f"{dimension}_id"))


def _is_large_order(line_versions: DataFrame) -> Column:
    """Return a predicate matching order IDs, including null, with enough rows to cause skew.

    The number of hot keys is capped at the shuffle partition count, since no remaining order can
    have more rows than an average partition.
    """
    row_counts = (
        line_versions.groupBy("order_id")
        .count()
        .filter(F.col("count") > SMALL_ORDER_ROWS)
    )
    largest_orders = row_counts.orderBy(F.desc("count")).take(
        shuffle_partitions(line_versions.sparkSession)
    )
    hot_keys = {row.order_id for row in largest_orders}
    is_hot_key = F.isnotnull("order_id") & F.col("order_id").isin(hot_keys - {None})
    return is_hot_key | F.isnull("order_id") if None in hot_keys else is_hot_key
