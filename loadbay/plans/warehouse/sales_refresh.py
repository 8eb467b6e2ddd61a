"""Incremental refresh of the sales fact, with cost proportional to the changed data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.joins import join_dimension, filter_to_batch_keys, anti_join
from loadbay.operators.ranking import latest_per_key
from loadbay.operators.reshape import union_by_name
from loadbay.plans.current import LINE_KEY, current_lines, latest_changes
from loadbay.plans.warehouse.sales_fact import (
    FACT_MONEY_TYPE,
    ORDER_FEEDS,
    members,
    build_sales_fact_rows,
)
from loadbay.sinks.compaction import compact_small_folders
from loadbay.sinks.keyed import KeyedTable, SortedKeyedTable
from loadbay.sinks.versioned import VersionedTable
from loadbay.sinks.workspace import (
    materialise,
    materialise_with_count,
    new_scratch_path,
)
from loadbay.sources.increments import extract_after, extract_between, extract_since
from loadbay.sources.schemas import SCHEMAS
from loadbay.sources.tables import read_feed

_DIMENSIONS = ("customer", "product")
_FACT_SCHEMA = f"""
    order_id bigint, line_no int, date_key int, customer_key bigint, product_key bigint,
    status string, quantity int, net_amount {FACT_MONEY_TYPE}, tax_amount {FACT_MONEY_TYPE},
    is_live boolean, rebuild_no bigint
"""
_MEMBERS_SCHEMA = "customer_id bigint, product_id bigint"
_UNRESOLVED_MEMBERS_SCHEMA = f"order_id bigint, {_MEMBERS_SCHEMA}"


def refresh_sales_fact(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cuts: Sequence[date] = (date(2024, 6, 15),),
) -> DataFrame:
    """Refresh the stored sales fact by rebuilding only the orders affected by changes.

    The result matches ``build_sales_fact``, even if one feed lags, or a customer or product arrives
    after its orders or is later deleted from its dimension.
    """
    fact = SalesFact(
        spark, source_dir, target_dir or new_scratch_path(spark, "sales-fact")
    )
    fact.take_struck_members()
    for cutoff in sorted(cuts):
        if not any(table.has_reached(str(cutoff)) for table in fact.current.values()):
            fact.take_arrivals(before=cutoff)
    fact.take_arrivals(before=None)
    fact.take_new_members()
    return fact.read()


class SalesFact:
    """The sales fact table and the state tables used to avoid rescanning feed history.

    ``current`` holds the current orders and lines, each with its feed's latest arrival time as its
    high-water mark. The fact's mark lists the two feed marks it has processed. ``awaited`` holds
    orders with an unresolved customer or product, and ``known`` holds the dimension ids as of the
    start of the last run. Every step is idempotent and can be retried after an interruption.
    """

    def __init__(self, spark: SparkSession, source_dir: str, target_dir: str):
        self.spark, self.source_dir = spark, source_dir
        base_dir = f"{target_dir}/refreshed_sales_fact"
        self.current = {
            feed: SortedKeyedTable(
                spark, f"{base_dir}/{feed}", SCHEMAS[feed], "order_id", deduplicate
            )
            for feed, deduplicate in zip(ORDER_FEEDS, (latest_changes, current_lines))
        }
        self.fact = KeyedTable(
            spark, f"{base_dir}/fact", _FACT_SCHEMA, "order_id", _latest_rebuilt_rows
        )
        self.awaited = VersionedTable(
            spark, f"{base_dir}/awaited_members", _UNRESOLVED_MEMBERS_SCHEMA
        )
        self.known = VersionedTable(spark, f"{base_dir}/known_members", _MEMBERS_SCHEMA)

    def read(self) -> DataFrame:
        """Return one row per current line of each live order."""
        return self.fact.read().filter("is_live").drop("is_live", "rebuild_no")

    def take_arrivals(self, before: date | None) -> None:
        """Upsert new records from each feed, then rebuild the affected orders."""
        order_id_dfs = []
        for (feed_name, table), fact_mark in zip(
            self.current.items(), self.fact.mark or (None, None)
        ):
            feed_df = read_feed(self.spark, self.source_dir, feed_name, since=fact_mark)
            feed_df = extract_between(feed_df, "arrived_at", None, before)
            rows, mark = extract_since(feed_df, "arrived_at", table.mark)
            if mark:
                table.upsert(rows, mark)
            order_id_dfs.append(
                extract_after(feed_df, "arrived_at", fact_mark).select("order_id")
            )
        marks = [table.mark for table in self.current.values()]
        if any(marks) and marks != self.fact.mark:
            rows = self._rebuilt(
                materialise(union_by_name(order_id_dfs).distinct(), "stale-orders")
            )
            if marks != self.awaited.mark:
                self.awaited.append(_find_unresolved_members(rows), marks)
                compact_small_folders(self.awaited, DataFrame.distinct)
            self.fact.upsert(rows, marks)

    def take_new_members(self) -> None:
        """Rebuild orders whose late-arriving customer or product is now in its dimension."""
        pending_df = self.awaited.read()
        for name in _DIMENSIONS:
            pending_df = join_dimension(
                pending_df, members(self.spark, self.source_dir, name), [f"{name}_id"]
            )
        is_resolved = F.isnotnull("customer_key") | F.isnotnull("product_key")
        resolved_df, count = materialise_with_count(
            pending_df.filter(is_resolved), "new-members", is_resolved
        )
        if count:
            self.fact.upsert(self._rebuilt(resolved_df))
            self.awaited.overwrite(
                anti_join(self.awaited.read(), resolved_df, self.awaited.schema.names)
            )

    def take_struck_members(self) -> None:
        """Rebuild orders whose customer or product was deleted from its dimension.

        The fact table is scanned only if there are deletions.
        """
        known_df = self.known.read()
        id_columns = self.known.schema.names
        current_df = union_by_name(
            members(self.spark, self.source_dir, name) for name in _DIMENSIONS
        )
        deleted_df = anti_join(known_df, current_df, id_columns)
        added_df = anti_join(current_df, known_df, id_columns)
        if not deleted_df.isEmpty():
            rows = self._rebuilt(
                self._orders_of(materialise(deleted_df, "struck-members"))
            )
            self.awaited.append(_find_unresolved_members(rows))
            self.fact.upsert(rows)
            self.known.overwrite(current_df)
        elif not added_df.isEmpty():
            self.known.append(added_df)
            compact_small_folders(self.known)

    def _orders_of(self, member_ids_df: DataFrame) -> DataFrame:
        """Return the ids of orders whose fact rows reference the given customers or products."""
        fact_df, order_id_dfs = self.read(), []
        for name in _DIMENSIONS:
            keys_df = member_ids_df.select(
                F.col(f"{name}_id").alias(f"{name}_key")
            ).dropna()
            order_id_dfs.append(
                filter_to_batch_keys(fact_df, keys_df, keys_df.columns).select(
                    "order_id"
                )
            )
        return materialise(union_by_name(order_id_dfs).distinct(), "stale-orders")

    def _rebuilt(self, orders_df: DataFrame) -> DataFrame:
        """Rebuild all fact rows of the given orders. Lines with no live order become tombstones."""
        changes_df, lines_df = (
            table.read_keys(orders_df) for table in self.current.values()
        )
        metadata_columns = {
            "is_live": F.isnull("orphan_line"),
            "rebuild_no": F.lit(self.fact.version),
        }
        rows = build_sales_fact_rows(changes_df, lines_df, self.source_dir).withColumns(
            metadata_columns
        )
        return materialise(rows.drop("orphan_line"), "fact-rows")


def _latest_rebuilt_rows(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, LINE_KEY, ["rebuild_no"])


def _find_unresolved_members(rows: DataFrame) -> DataFrame:
    return union_by_name(
        rows.filter(F.col(f"{name}_id") != F.col(f"{name}_key")).select(
            "order_id", f"{name}_id"
        )
        for name in _DIMENSIONS
    ).distinct()
