"""Tests comparing job output with hand-calculated results. All data is synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from loadbay.errors import JobError
from loadbay.plans import ingest, loads, orders, quality, warehouse
from loadbay.plans.ingest.order_inbox import OrderInbox, load_order_inbox
from loadbay.plans.quality.keys import UNIQUE_KEYS
from loadbay.sources.schemas import SCHEMAS
from tests.support import (
    SimulatedCrash,
    make_arrow_table,
    assert_rows,
    get_parquet_mtimes,
    to_row_multiset,
    write_tables,
)

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))


def make_order_change(change_id, order_id, month, status="NEW", total=0, **overrides):
    timestamp = datetime(2024, month, 15)
    row = {
        "change_id": change_id,
        "order_id": order_id,
        "changed_at": timestamp,
        "arrived_at": timestamp,
    }
    if status is None:
        return row | {"op": "D"} | overrides
    return row | {"op": "U", "status": status, "total": Decimal(total)} | overrides


def make_order_line(version_id, order_id, month, **overrides):
    ids = {"version_id": version_id, "order_id": order_id, "line_no": version_id}
    return ids | {"arrived_at": datetime(2024, month, 10)} | overrides


def make_payment(
    message_id, order_id, month, payment_ref, amount_cents, kind="capture"
):
    payload = json.dumps(
        {"payment_ref": payment_ref, "kind": kind, "amount_cents": amount_cents}
    )
    ids = {"message_id": message_id, "order_id": order_id}
    return ids | {"received_at": datetime(2024, month, 20), "payload": payload}


def make_customer(row_id, customer_id, snapshot_date, **overrides):
    return {
        "row_id": row_id,
        "customer_id": customer_id,
        "snapshot_date": snapshot_date,
        **overrides,
    }


@pytest.fixture
def source(tmp_path_factory):
    """Return a factory for source directories in which unspecified tables are empty."""
    empty_tables = dict.fromkeys(SCHEMAS, [])
    return lambda **tables: write_tables(
        tmp_path_factory.mktemp("source"), **empty_tables | tables
    )


def test_order_restatements(spark, source):
    changes = [
        make_order_change(1, 1, 1, total=10, order_date=JANUARY),
        make_order_change(2, 2, 1, total=5, order_date=JANUARY),
        make_order_change(5, 1, 2, total=12, order_date=FEBRUARY),
        make_order_change(4, 1, 3, total=99, order_date=JANUARY),
        make_order_change(6, 2, 4, "CANCELLED", total=5, order_date=JANUARY),
    ]
    assert_rows(
        orders.order_restatements(spark, source(order_changes=changes)),
        [
            (JANUARY, JANUARY, 2, 15, 2, 15),
            (JANUARY, FEBRUARY, 1, 5, -1, -10),
            (FEBRUARY, FEBRUARY, 1, 12, 1, 12),
            (JANUARY, APRIL, 0, 0, -1, -5),
        ],
    )


def test_status_transitions(spark, source):
    steps = [
        (1, "NEW"),
        (1, "SHIPPED"),
        (1, None),
        (1, "NEW"),
        (2, "PAID"),
        (2, "PAID"),
    ]
    changes = [
        make_order_change(change_id, order_id, 1, status)
        for change_id, (order_id, status) in enumerate(steps)
    ]
    assert_rows(
        quality.check_status_transitions(
            spark, source(order_changes=changes + changes[:2])
        ),
        [
            ("(absent)", "NEW", 2, 0, True),
            ("NEW", "SHIPPED", 1, 1, False),
            ("SHIPPED", "(absent)", 1, 2, True),
            ("(absent)", "PAID", 1, 4, False),
            ("PAID", "PAID", 1, 5, True),
        ],
    )


def test_daily_order_backlog(spark, source):
    steps = [(1, 1, "NEW", 10), (2, 1, "NEW", 5), (2, 1, "PAID", 5), (1, 3, None, 0)]
    changes = [
        make_order_change(
            change_id, order_id, 1, status, total, changed_at=datetime(2024, 1, day, 23)
        )
        for change_id, (order_id, day, status, total) in enumerate(steps)
    ]
    backlog_df = orders.daily_order_backlog(spark, source(order_changes=changes))
    expected_by_status = {
        "NEW": [(1, 10), (1, 10), (0, 0)],
        "PAID": [(1, 5)] * 3,
        "SHIPPED": [(0, 0)] * 3,
    }
    assert_rows(
        backlog_df,
        [
            (date(2024, 1, n + 1), status, *daily_totals[n])
            for status, daily_totals in expected_by_status.items()
            for n in range(3)
        ],
    )


def test_text_patterns(spark, source):
    texts = [
        (JANUARY, "31.12.2023"),
        (MARCH, "01.02.2024"),
        (MARCH, "3 März 24"),
        (APRIL, None),
    ]
    rows = [
        make_customer(n, n, day, signup_text=text)
        for n, (day, text) in enumerate(texts)
    ]
    patterns_df = quality.profile_text_patterns(spark, source(customer_snapshots=rows))
    assert_rows(
        patterns_df.filter("column_name = 'signup_text'").drop("column_name"),
        [
            ("99.99.9999", 2, JANUARY, MARCH),
            ("9 a 99", 1, MARCH, MARCH),
            (None, 1, APRIL, APRIL),
        ],
    )


def test_file_audit(spark, source):
    files = {
        "a": ["order_id,note", "x", "", "y", "#COUNT,9", "#COUNT,2"],
        "b": ["order_id,note", "x", "", "y", "#COUNT,9", "#COUNT,2"],
        "c": ["order_id,note", "x", "", "y", "#COUNT,2", "#COUNT,9"],
        "d": ["x", "x", "#COUNT,two"],
    }
    lines = [(name, text) for name, texts in files.items() for text in texts]
    export_rows = [(i, *entry) for i, entry in enumerate(lines)]
    assert_rows(
        ingest.audit_order_files(spark, source(order_export=export_rows)),
        [
            ("a", 2, 2, None, "ok"),
            ("b", 2, 2, "a", "copy"),
            ("c", 2, 9, None, "count_mismatch"),
            ("d", 2, None, None, "no_trailer"),
        ],
    )


def test_payment_reconciliation(spark, source):
    changes = [
        make_order_change(1, 1, 1, total=10),
        make_order_change(2, 2, 1, "CANCELLED", 7),
        make_order_change(3, 3, 1, total=4),
    ]
    messages = [
        make_payment(1, 1, 1, "a", 9999),
        make_payment(2, 1, 1, "a", 1200),
        make_payment(3, 1, 1, "b", 200, "refund"),
        make_payment(4, 2, 1, "c", 700),
        make_payment(5, 3, 1, "d", "400"),
        make_payment(6, 4, 1, "e", 100),
    ]
    assert_rows(
        quality.reconcile_payments(
            spark, source(order_changes=changes, payment_messages=messages)
        ),
        [
            (1, 10, 10, 2, "settled"),
            (2, 0, 7, 1, "overpaid"),
            (3, 4, 0, 0, "underpaid"),
            (4, 0, 1, 1, "no_order"),
        ],
    )


def test_monthly_balances_preserve_closed_months_and_include_all_payments(
    spark, source
):
    changes = [
        make_order_change(1, 1, 1, total=100, customer_id=7),
        make_order_change(2, 2, 2, total=30, customer_id=8),
        make_order_change(3, 1, 3, "CANCELLED", 100, customer_id=7),
        make_order_change(4, 2, 3, None),
    ]
    messages = [
        make_payment(1, 1, 1, "a", 4000),
        make_payment(2, 2, 1, "early", 1000),
        make_payment(3, 1, 2, "a", 4000),
        make_payment(4, 2, 4, "after the delete", 500),
    ]

    def compute_balances(changes, messages):
        source_dir = source(order_changes=changes, payment_messages=messages)
        return warehouse.monthly_customer_balances(spark, source_dir)

    january_balance = (7, JANUARY, 100, 40, 60)
    assert_rows(compute_balances(changes[:1], messages[:2]), [january_balance])
    assert_rows(
        compute_balances(changes, messages),
        [
            january_balance,
            (7, FEBRUARY, 0, 0, 60),
            (7, MARCH, -100, 0, -40),
            (7, APRIL, 0, 0, -40),
        ]
        + [(8, FEBRUARY, 30, 10, 20), (8, MARCH, -30, 0, -10), (8, APRIL, 0, 5, -15)],
    )


def test_unique_key_check_detects_conflicts_in_any_business_column(spark, source):
    def make_value(field, i):
        values_by_type = {
            "int": i,
            "str": f" s{i}",
            "dec": Decimal(1),
            "stru": {"weight_g": 1},
        }
        values_by_type |= {"dat": date(2024, 1, i), "tim": datetime(2024, 1, i)}
        return (
            values_by_type.get(str(field.type)[:4])
            or values_by_type[str(field.type)[:3]]
        )

    tables, expected = {}, []
    for table, key_columns, delivery_columns in UNIQUE_KEYS:
        schema = make_arrow_table(SCHEMAS[table], []).schema
        non_key_fields = [field for field in schema if field.name not in key_columns]
        tables[table] = [
            {name: make_value(schema.field(name), i) for name in key_columns}
            | overrides
            for i, field in enumerate(non_key_fields, start=1)
            for overrides in ({}, {field.name: make_value(field, 1)})
        ]
        expected.append(
            (len(non_key_fields), len(non_key_fields) - len(delivery_columns))
        )
    tables["product_master"][-1]["sku"] = (
        tables["product_master"][-1]["sku"].strip().upper()
    )
    counts_df = quality.check_unique_keys(spark, source(**tables))
    assert_rows(counts_df.select("repeated_keys", "conflicting_keys"), expected)


def test_drift_is_detected_in_each_shifted_column(spark, source):
    shifted_values = {
        "product_id": 1,
        "quantity": 2,
        "return_flag": "R",
        "ship_date": date(1970, 1, 1),
    }
    shifted_values |= dict.fromkeys(["amount", "discount", "tax"], Decimal(1))
    rows = [make_order_line(month, 1, month) for month in range(1, 9)]
    rows += [
        make_order_line(-n, 1, n, **dict(list(shifted_values.items())[: n - 1]))
        for n in range(1, 9)
    ]
    drift_df = quality.measure_line_drift(spark, source(order_lines=rows)).filter(
        "shift_bp > 0"
    )
    assert_rows(
        drift_df.select("column_name", "arrival_month", "shift_bp"),
        [
            (name, date(2024, month, 1), 5000)
            for month, name in enumerate(shifted_values, start=2)
        ],
    )


def test_corrected_extracts_restate_affected_history_intervals(spark, source, tmp_path):
    snapshot_dates = [JANUARY, FEBRUARY, MARCH, APRIL]
    rows = [
        make_customer(n, 1 + n % 2, snapshot_dates[n // 2], segment="A")
        for n in range(8)
    ]
    corrected_row = make_customer(9, 1, MARCH, segment="B")
    expected = [
        (1, 1, "A", None, JANUARY, MARCH, False),
        (1, 2, "B", None, MARCH, APRIL, False),
        (1, 3, "A", None, APRIL, None, True),
        (2, 1, "A", None, JANUARY, MARCH, False),
        (2, 2, "A", None, APRIL, None, True),
    ]
    for extracts in (rows, [*rows[:4], corrected_row, *rows[6:]]):
        source_dir = source(customer_snapshots=extracts)
        history_df = loads.restate_customer_history(spark, source_dir, str(tmp_path))
    assert_rows(history_df, expected)

    late_rows = [rows[5] | {"arrived_at": datetime(2024, 4, 2)}]
    for extracts in (
        late_rows,
        [*late_rows, corrected_row | {"arrived_at": datetime(2024, 4, 2, 0, 0, 0, 5)}],
    ):
        source_dir = source(customer_snapshots=rows, customer_late_extracts=extracts)
        history_df = loads.apply_late_extracts(spark, source_dir, str(tmp_path))
    assert_rows(history_df, expected)


def test_fact_refresh_handles_lagging_feeds_and_late_arriving_dimensions(
    spark, source, tmp_path
):
    batches = [
        {
            "order_changes": [
                make_order_change(1, 1, 2, customer_id=7),
                make_order_change(2, 2, 3),
            ],
            "order_lines": [
                make_order_line(1, 1, 1, product_id=5),
                make_order_line(2, 2, 1),
                make_order_line(3, 3, 1),
            ],
        },
        {
            "order_lines": [make_order_line(4, 2, 2)],
            "customer_snapshots": [make_customer(1, 7, APRIL)],
        },
        {"product_master": [{"product_id": 5}]},
        {
            "order_changes": [
                make_order_change(3, 2, 4, None),
                make_order_change(4, 3, 4),
            ]
        },
    ]
    tables = {}
    for batch in batches:
        tables |= {name: tables.get(name, []) + rows for name, rows in batch.items()}
        source_dir = source(**tables)
        previous_mtimes = get_parquet_mtimes(tmp_path)
        fact_df = warehouse.refresh_sales_fact(spark, source_dir, str(tmp_path))
        assert_rows(
            fact_df, to_row_multiset(warehouse.build_sales_fact(spark, source_dir))
        )
        assert previous_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    assert_rows(
        fact_df.select("order_id", "customer_key", "product_key"),
        [(1, 7, 5), (3, -1, -1)],
    )


def test_fact_refresh_handles_deleted_and_restored_dimension_members(
    spark, source, tmp_path
):
    feeds = {
        "order_changes": [
            make_order_change(1, 1, 1, customer_id=7),
            make_order_change(2, 2, 1, customer_id=8),
        ],
        "order_lines": [
            make_order_line(1, 1, 1, product_id=6),
            make_order_line(2, 2, 1, product_id=5),
        ],
    }

    def refresh_and_get_keys(customer_ids, product_ids):
        source_dir = source(
            customer_snapshots=[make_customer(n, n, APRIL) for n in customer_ids],
            product_master=[{"product_id": n} for n in product_ids],
            **feeds,
        )
        fact_df = warehouse.refresh_sales_fact(
            spark, source_dir, str(tmp_path), cuts=[]
        )
        return fact_df.select("order_id", "customer_key", "product_key")

    assert_rows(refresh_and_get_keys([7, 8], [5, 6]), [(1, 7, 6), (2, 8, 5)])
    assert_rows(refresh_and_get_keys([8], [6]), [(1, -1, 6), (2, 8, -1)])
    assert_rows(refresh_and_get_keys([7, 8], [6]), [(1, 7, 6), (2, 8, -1)])


def test_held_line_retry_rejects_as_of_date_before_loaded_orders(
    spark, source, tmp_path
):
    future_change = make_order_change(1, 1, 1) | {"arrived_at": datetime(2031, 1, 1)}
    source_dir = source(
        order_changes=[future_change], order_lines=[make_order_line(1, 1, 1)]
    )
    with pytest.raises(JobError, match="cannot run as of 2030"):
        loads.retry_held_lines(
            spark, source_dir, str(tmp_path), [None, date(2030, 1, 1)]
        )


def test_held_lines_are_retried_from_persisted_table(spark, source, tmp_path):
    changes = [
        make_order_change(1, 1, 1),
        make_order_change(2, 2, 1, customer_id=7),
        make_order_change(3, 3, 1, None),
    ]
    first_source_dir = source(
        order_changes=changes,
        order_lines=[make_order_line(n, n, 1) for n in (1, 2, 3, 4, 4)],
    )
    loads.retry_held_lines(spark, first_source_dir, str(tmp_path), [None])
    changes += [
        make_order_change(4, 1, 2, None),
        make_order_change(5, 4, 2, customer_id=8),
    ]
    second_source_dir = source(
        order_changes=changes, customer_snapshots=[make_customer(1, 7, FEBRUARY)]
    )
    lines_df = loads.retry_held_lines(spark, second_source_dir, str(tmp_path), [None])
    assert_rows(
        lines_df.drop("order_id", "line_no", "amount"),
        [
            (1, 1, None, 1, None, None),
            (2, 1, "no_customer", 2, 7, None),
            (3, 1, "deleted", None, None, "deleted"),
            (4, 1, "no_order", None, None, "no_customer"),
        ],
    )
    files = set(tmp_path.rglob("*"))
    loads.retry_held_lines(spark, second_source_dir, str(tmp_path), [None])
    assert set(tmp_path.rglob("*")) == files


def test_rfm_scores_use_quintiles_and_score_ties_equally(spark, source):
    spend_by_customer = {1: 10, 2: 10, 3: 20, 4: 30}
    changes = [
        make_order_change(n, n, 1, total=spend, customer_id=n, order_date=MARCH)
        for n, spend in spend_by_customer.items()
    ]
    changes += [
        make_order_change(5, 5, 1, customer_id=1, order_date=APRIL),
        make_order_change(6, 6, 1, "CANCELLED", 50, customer_id=5, order_date=APRIL),
    ]
    source_dir = source(
        order_changes=changes, customer_snapshots=[make_customer(1, 6, JANUARY)]
    )
    mart_df = warehouse.build_customer_mart(spark, source_dir)
    assert_rows(
        mart_df.select(
            "customer_id", "spend", "recency_score", "frequency_score", "spend_score"
        ),
        [(1, 10, 4, 4, 1), (2, 10, 1, 1, 1), (3, 20, 1, 1, 3), (4, 30, 1, 1, 4)]
        + [(6, 0, None, None, None)],
    )


def test_inbox_file_is_loaded_once_when_new_files_arrive_after_crash(
    spark, tmp_path, stop_before
):
    inbox_dir = tmp_path / "inbox"
    target_dir = str(tmp_path / "target")
    inbox_dir.mkdir()
    content = "order_id,more\n1,2,NEW,3.50,2024-01-01,,\nbroken\n#COUNT,2\n"
    (inbox_dir / "b [1]+%41.csv").write_text(content)
    stop_before(lambda n: n == 3)
    with pytest.raises(SimulatedCrash):
        load_order_inbox(spark, str(inbox_dir), target_dir)
    for name, text in {
        "a.csv": content,
        "c.csv": content.replace("broken", ""),
        "d": "",
    }.items():
        (inbox_dir / name).write_text(text)
    expected = [
        ("b [1]+%41.csv", 1, 2, "loaded", 1, 1, 3.5),
        ("a.csv", 2, 2, "copy", 0, 0, 0),
        ("c.csv", 2, 1, "count_mismatch", 0, 0, 0),
        ("d", 2, 0, "no_trailer", 0, 0, 0),
    ]
    assert_rows(load_order_inbox(spark, str(inbox_dir), target_dir), expected)
    (inbox_dir / "c.csv").write_text(content)
    assert_rows(load_order_inbox(spark, str(inbox_dir), target_dir), expected)
    order_inbox = OrderInbox(spark, str(inbox_dir), target_dir)
    assert_rows(order_inbox.orders.read().select("order_id"), [(1,)])
    assert_rows(order_inbox.quarantine.read(), [("b [1]+%41.csv", "shape", "broken")])
