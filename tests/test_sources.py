"""Tests for source readers and schema validation. The malformed records are synthetic."""

import csv
import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from loadbay.errors import SchemaMismatchError
from loadbay.functions.json_values import json_integer, json_string
from loadbay.operators.json_objects import JsonField
from loadbay.plans.ingest.event_deliveries import append_event_deliveries
from loadbay.plans.ingest.order_files import load_order_files
from loadbay.sources.increments import batches_since, extract_since
from loadbay.sources.lines import CsvField, read_delimited, read_json_lines
from loadbay.sources.tables import read_parquet
from tests.support import assert_rows, get_parquet_mtimes, make_df

NOON = datetime(2024, 1, 1, 12)


@pytest.fixture
def stored(spark, tmp_path):
    def write_parquet(name, schema, rows):
        make_df(spark, schema, rows).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_parquet


def test_read_parquet_selects_by_name_and_ignores_extra_columns(spark, stored):
    path = stored("table", "extra int, b string, a bigint", [(0, "x", 1)])
    assert_rows(read_parquet(spark, path, "a bigint, b string"), [(1, "x")])


def test_schema_error_reports_all_missing_columns_and_type_mismatches(spark, stored):
    path = stored("table", "a int", [(1,)])
    with pytest.raises(
        SchemaMismatchError, match="a should be bigint but is int.*b .* is missing"
    ):
        read_parquet(spark, path, "a bigint, b string")


def test_extract_returns_only_rows_strictly_after_watermark(spark):
    later = NOON.replace(microsecond=1)
    df = make_df(spark, "at timestamp_ntz", [(NOON,), (later,)])
    new_df, watermark = extract_since(df, "at", str(NOON))
    assert_rows(new_df, [(later,)])
    empty_df, next_watermark = extract_since(df, "at", watermark)
    assert empty_df.isEmpty() and next_watermark is None


def test_row_at_cutoff_belongs_to_next_batch(spark):
    df = make_df(spark, "at timestamp_ntz", [(NOON,), (datetime(2024, 2, 1),)])
    cutoffs = [date(2024, 3, 1), date(2024, 2, 1), date(2023, 1, 1)]
    sizes = [
        (batch.count(), watermark)
        for batch, watermark in batches_since(df, "at", None, cutoffs)
    ]
    assert sizes == [(1, "2024-01-01 12:00:00"), (1, "2024-02-01 00:00:00")]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_read_delimited_round_trips_stdlib_csv_output(spark, tmp_path, quoting):
    rng = random.Random(0)
    records = [
        ["".join(rng.choices('a,"\\ \té箱', k=rng.randrange(5))) for _ in "abc"]
        for _ in range(500)
    ]
    records.append(["", 'a,"' * 50_000, ""])
    with open(tmp_path / "file.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, quoting=quoting).writerows(records)
    actual = read_delimited(spark, str(tmp_path), [CsvField(name) for name in "abc"])
    assert_rows(
        actual, [(*[cell or None for cell in record], None, None) for record in records]
    )


def test_rejected_json_lines_preserve_raw_text(spark, tmp_path):
    valid = json.dumps({"name": ' é\n"', "id": 1})
    (tmp_path / "file.json").write_text(
        "\n".join([valid, " \t", '{"id": "2"}', valid + "x"])
    )
    fields = [
        JsonField("id", json_integer, "$.id", reason="id"),
        JsonField("name", json_string, "$.name"),
    ]
    expected = [
        (1, ' é\n"', None, None),
        (None, None, "id", '{"id": "2"}'),
        (None, None, "json", valid + "x"),
    ]
    assert_rows(read_json_lines(spark, str(tmp_path), fields), expected)


def test_rerun_overwrites_table_and_quarantine(spark, tmp_path):
    file = tmp_path / "orders.csv"
    table = tmp_path / "table"
    file.write_text("1,2,NEW,1.00,2024-01-01,,\nx,y,NEW,z,2024-01-01,,\n#COUNT,2\n")
    first_load = load_order_files(spark, str(file), str(table))
    assert_rows(
        first_load.select("order_id", "reject_reason"), [(1, None), (None, "id")]
    )
    assert get_parquet_mtimes(table / "outcome=quarantined")

    file.write_text("3,2,NEW,1.00,2024-01-01,,\n")
    assert_rows(
        load_order_files(spark, str(file), str(table)).select("order_id"), [(3,)]
    )
    assert not get_parquet_mtimes(table / "outcome=quarantined")


def test_deliveries_are_upgraded_to_latest_schema_and_appended_once(
    spark, stored, tmp_path
):
    v1_schema = (
        "user_id bigint, event_type string, event_ts timestamp_ntz, event_id bigint"
    )
    deliveries = [
        stored("first", v1_schema, [(7, "view", NOON, 1)]),
        stored(
            "second", f"amount_cents bigint, {v1_schema}", [(-105, None, None, None, 2)]
        ),
    ]
    table = tmp_path / "events"
    append_event_deliveries(spark, deliveries[:1], str(table))
    initial_mtimes = get_parquet_mtimes(table)
    assert_rows(
        append_event_deliveries(spark, deliveries, str(table)),
        [
            (1, NOON, 7, "view", None, None, 1),
            (2, None, None, None, None, Decimal("-1.05"), 2),
        ],
    )
    assert initial_mtimes.items() <= get_parquet_mtimes(table).items()


def test_deliveries_are_deduplicated_by_path_not_list_position(spark, stored, tmp_path):
    schema = (
        "event_id bigint, event_ts timestamp_ntz, user_id bigint, event_type string"
    )
    first, second = (stored(f"day-{n}", schema, [(n, NOON, 7, "view")]) for n in (1, 2))
    for deliveries in ([first], [second], [f"file://{second}/", first]):
        events = append_event_deliveries(spark, deliveries, str(tmp_path / "events"))
    assert_rows(events.select("event_id"), [(1,), (2,)])


def test_delivery_with_unknown_schema_is_rejected(spark, stored, tmp_path):
    unknown_schema = (
        "event_id bigint, event_ts timestamp_ntz, user_id string, event_type string"
    )
    delivery = stored("delivery", unknown_schema, [(1, NOON, "7", "view")])
    with pytest.raises(SchemaMismatchError, match="fits no declared layout"):
        append_event_deliveries(spark, [delivery], str(tmp_path / "events"))
    assert not get_parquet_mtimes(tmp_path / "events")
