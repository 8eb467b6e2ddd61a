"""Tests that the I/O cost of a small batch is roughly independent of the target table's size."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loadbay.plans.current import latest_changes
from loadbay.plans.loads.held_lines import retry_held_lines
from loadbay.plans.loads.orders import order_table
from loadbay.plans.warehouse import refresh_sales_fact
from loadbay.sinks.keyed import SortedKeyedTable
from loadbay.sources.schemas import SCHEMAS
from loadbay.sources.tables import read_feed
from loadbay.streaming.activity import LastEventsJob
from loadbay.streaming.orders import StatusTotalsJob
from tests.support import (
    make_arrow_table,
    assert_rows,
    make_df,
    count_rows_on_disk,
    count_rows_read,
    write_tables,
)

SIZES = (20_000, 200_000)


def make_feed_df(spark, feed, keys, day):
    """Build one feed row per key, with IDs derived from the key. Later days get higher versions."""
    schema = make_df(spark, SCHEMAS[feed], []).schema
    values = {
        **dict.fromkeys(
            ["change_id", "version_id", "event_id"], F.col("id") + day * 10**9
        ),
        **dict.fromkeys(["arrived_at", "event_ts"], F.lit(str(datetime(2024, 1, day)))),
        **{
            "order_id": F.col("id"),
            "line_no": F.lit(1),
            "op": F.lit("U"),
            "status": F.lit(day),
        },
        "customer_id": F.col("id") if feed == "event_feed" else F.lit(None),
    }
    columns = [
        values.get(field.name, F.lit(None)).cast(field.dataType) for field in schema
    ]
    return keys.select(columns).toDF(*schema.names)


def merge_orders(spark, folder, keys, day):
    order_table(spark, f"{folder}/target").upsert(
        make_feed_df(spark, "order_changes", keys, day)
    )


def upsert_last_events(spark, folder, keys, day):
    job = LastEventsJob(spark, f"{folder}/target")
    job.apply_batch(make_feed_df(spark, "event_feed", keys, day), day)


def total_statuses(spark, folder, keys, day):
    job = StatusTotalsJob(spark, f"{folder}/target")
    feed = "order_changes"
    job.apply_batch(make_feed_df(spark, feed, keys, day).select(*job.feeds[feed]), day)


def land_orders(spark, folder, keys, day) -> str:
    source_dir = write_tables(
        folder / "source", customer_snapshots=[], product_master=[]
    )
    for feed in ("order_changes", "order_lines"):
        make_feed_df(spark, feed, keys, day).write.parquet(
            f"{source_dir}/{feed}.parquet", "append"
        )
    return source_dir


def refresh_fact(spark, folder, keys, day):
    refresh_sales_fact(
        spark, land_orders(spark, folder, keys, day), f"{folder}/target", cuts=[]
    )


def retry_lines(spark, folder, keys, day):
    retry_held_lines(
        spark, land_orders(spark, folder, keys, day), f"{folder}/target", [None]
    )


@pytest.mark.parametrize(
    "apply",
    [merge_orders, upsert_last_events, total_statuses, refresh_fact, retry_lines],
)
def test_rows_read_and_written_do_not_scale_with_table_size(spark, tmp_path, apply):
    def measure_io(size: int) -> tuple[int, int]:
        folder = tmp_path / str(size)
        apply(spark, folder, spark.range(size), 1)
        rows_before = count_rows_on_disk(folder / "target")
        keys = spark.range(size - 50, size + 50).union(spark.range(0, size, size // 4))
        rows_read = count_rows_read(spark, lambda: apply(spark, folder, keys, 2))
        return rows_read, count_rows_on_disk(folder / "target") - rows_before

    (rows_read, rows_written), (rows_read_at_scale, rows_written_at_scale) = map(
        measure_io, SIZES
    )
    assert rows_written == rows_written_at_scale <= 3 * 104
    assert rows_read_at_scale <= 1.5 * rows_read < 2 * SIZES[0]


@pytest.mark.parametrize(
    "mark", [datetime(2024, 3, 10, 2, 30, 0, 500), datetime(1970, 1, 1)]
)
def test_read_feed_skips_rows_before_watermark(spark, tmp_path, mark):
    (tmp_path / "event_feed.parquet").mkdir()
    timestamps = [
        mark - timedelta(hours=2),
        mark + timedelta.resolution,
        datetime(9999, 1, 1),
    ]
    for i, ts in enumerate(timestamps):
        events = make_arrow_table(
            SCHEMAS["event_feed"], [{"event_id": i, "received_at": ts}]
        )
        pq.write_table(events, tmp_path / f"event_feed.parquet/{i}.parquet")
    recent_events = read_feed(spark, str(tmp_path), "event_feed", since=str(mark))
    assert_rows(recent_events.select("event_id"), [(1,), (2,)])


def test_lookup_finds_sparse_and_boundary_keys(spark, tmp_path):
    keys = [-(2**63), -257, -1, 0, 255, 256, 2**63 - 1, *(n**5 for n in range(4, 300))]
    schema = "order_id bigint, change_id bigint"
    table = SortedKeyedTable(spark, str(tmp_path), schema, "order_id", latest_changes)
    for change_id in (2, 0, 3, 1, 2):
        table.upsert(make_df(spark, schema, [(key, change_id) for key in keys]))
    lookup_keys = make_df(spark, "order_id bigint", zip([*keys[::2], 7]))
    assert_rows(table.read_keys(lookup_keys), [(key, 3) for key in keys[::2]])
    assert_rows(table.read(), [(key, 3) for key in keys])
