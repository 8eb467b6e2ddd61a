"""Declared schemas of the tables in the landing directory.

Timestamps have no time zone and represent UTC. Amounts are in euros. Feed delivery is
at-least-once: rows of ``event_feed``, ``order_changes`` or ``order_lines`` with the same value in
the first column are duplicates.
"""

SCHEMAS = {
    "event_feed": """
        event_id bigint, event_ts timestamp_ntz, received_at timestamp_ntz, customer_id bigint,
        event_type string, product_id bigint, amount decimal(12,2), props string
    """,
    "order_changes": """
        change_id bigint, order_id bigint, op string, changed_at timestamp_ntz,
        arrived_at timestamp_ntz, customer_id bigint, order_date date, status string,
        priority string, total decimal(12,2), freight decimal(12,2), currency string
    """,
    "order_lines": """
        version_id bigint, order_id bigint, line_no int, product_id bigint, quantity int,
        amount decimal(12,2), discount decimal(4,2), tax decimal(4,2), return_flag string,
        ship_date date, updated_at timestamp_ntz, arrived_at timestamp_ntz
    """,
    "order_export": "line_id bigint, file_name string, raw_line string",
    "payment_messages": """
        message_id bigint, queue_name string, queue_offset bigint, order_id bigint,
        received_at timestamp_ntz, payload string
    """,
    "customer_snapshots": """
        row_id bigint, snapshot_date date, customer_id bigint, name string, email string,
        phone string, postcode string, country_code string, segment string,
        balance_text string, signup_text string, opt_in_text string
    """,
    "product_master": """
        product_id bigint, sku string, name string, brand string, category_id bigint,
        list_price decimal(12,2), replaced_by bigint,
        package struct<length_cm: int, width_cm: int, height_cm: int, weight_g: int>,
        description string
    """,
    "product_categories": "category_id bigint, parent_id bigint, name string",
    "erasure_requests": "request_id bigint, customer_id bigint, requested_at timestamp_ntz",
    "countries": "country_code string, country_name string, sales_region string",
    "fx_rates": "rate_id bigint, currency string, rate_date date, rate decimal(12,6)",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": """
        c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string
    """,
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string
    """,
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,
        l_quantity double, l_extendedprice double, l_discount double, l_tax double,
        l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz
    """,
    "events": """
        event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double,
        props string
    """,
}
# Rows with the same snapshot date and arrival time form one full extract, which supersedes any
# earlier extract for that date.
SCHEMAS["customer_late_extracts"] = (
    f"{SCHEMAS['customer_snapshots']}, arrived_at timestamp_ntz"
)

# Arrival timestamp column of each feed: when the row reached the landing directory.
ARRIVAL_COLUMNS = {
    "event_feed": "received_at",
    "order_changes": "arrived_at",
    "order_lines": "arrived_at",
    "payment_messages": "received_at",
}
# Record ID column of each feed.
ID_COLUMNS = {
    "event_feed": "event_id",
    "order_changes": "change_id",
    "order_lines": "version_id",
    "payment_messages": "message_id",
}
