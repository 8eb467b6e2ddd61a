"""Synthetic data for a small landing folder, with a high proportion of edge cases.

Values have low cardinality, so ties, nulls and exact boundary values are frequent. Keys are skewed:
one customer, order, product, file, queue and payload each account for about a third of their table.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

MICROSECOND = timedelta(microseconds=1)
NBSP = "\N{NO-BREAK SPACE}"
NAN, INFINITY = float("nan"), float("inf")

# The jobs' default cutoffs, the hours skipped and repeated by DST, and a year boundary.
ANCHOR_TIMES = [
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 5, 1),
    datetime(2024, 5, 3),
    datetime(2024, 6, 1),
    datetime(2024, 6, 15),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 1, 1),
]
AMOUNTS = [
    None,
    "0.00",
    "0.01",
    "-0.05",
    "0.50",
    "10.10",
    "10.10",
    "33.33",
    "-12.35",
    "999999.99",
]
FRACTIONS = [
    None,
    "0.00",
    "0.05",
    "0.05",
    "0.50",
    "0.50",
    "1.00",
    "1.01",
    "-0.01",
    "20.00",
]
STATUSES = [
    None,
    "NEW",
    "NEW",
    "PAID",
    "SHIPPED",
    "DELIVERED",
    "CANCELLED",
    "new",
    " NEW",
    "",
]
DAYS = [
    None,
    date(1970, 1, 1),
    date(2000, 1, 1),
    date(2024, 1, 31),
    date(2024, 2, 1),
    date(2024, 2, 29),
    date(2024, 4, 30),
    date(2024, 5, 1),
    date(2024, 6, 30),
    date(2024, 7, 1),
]
JSON_VALUES = [
    "7",
    "-0",
    "1.0",
    "1e2",
    "9223372036854775807",
    "-9223372036854775808",
    "9223372036854775808",
    '"7"',
    '""',
    r'" a\"\\\n\/ "',
    "null",
    "true",
    "[]",
    '[{"kind":"x"}]',
    '{"kind":"phone","app":4.2,"type":"card"}',
    '{"Kind":"phone","app":"4.2","type":null}',
]
NOT_JSON_OBJECTS = [
    None,
    "",
    " \t",
    "null",
    "[{}]",
    '"{}"',
    '{"k":1',
    '{"k":1} x',
    '{"k":1}{"k":2}',
    '{"k":1},{"k":2}',
    '{"k":1}]',
    '{"k":1},5]',
    '{"k":1,}',
    "{'k':1}",
    '{"k":01}',
    '{"k":1,"z":NaN}',
    '{"k":1,"z":"\t"}',
    r'{"k":1,"z":"\x"}',
    '\N{BYTE ORDER MARK}{"k":1}',
]
PAID_TIMES = [
    "2024-03-10T02:30:00Z",
    "2024-03-10T02:30:00-05:00",
    "2024-01-01T00:10:00+00:30",
    "2024-01-01T00:10:00-00:30",
    "2024-02-29T23:59:59+18:00",
    "1582-10-10T00:00:00Z",
]
INVALID_TIMES = [
    "2024-02-29T23:59:59+18:01",
    "2023-02-29T10:00:00Z",
    "2024-01-01T24:00:00Z",
    "2024-01-01T10:00:60Z",
    "2024-01-01T10:00:00+01:60",
    "2024-01-01T10:00:00.5Z",
    "2024-01-01 10:00:00Z",
    "2024-01-01T10:00:00",
    "2024-01-01T10:00:00Z\n",
]
# (valid values, invalid values) for each field of an exported order.
CSV_FIELDS = [
    (
        ["1", '"007"', "9" * 18],
        ["", "9" * 19, "-1", " 1", "1\x85", "\N{ARABIC-INDIC DIGIT ONE}"],
    ),
    (["2", "", '""'], ["x", "1.0"]),
    (["NEW", " new ", "", '"a,b"'], ['a"b', '"a"b']),
    (
        ["1.50", "-0.00", '"9999999999.99"'],
        ["1.5", "1", "", "+1.50", "12345678901.00", "1e2.00"],
    ),
    (
        ["2024-02-29", "0001-01-01", "1582-10-10"],
        ["2023-02-29", "0000-01-01", "2024-2-9", ""],
    ),
    (["1-URGENT", "\\", "null"], ['"', "a,b"]),
    (
        ["", '""""', '"x\\"', '"a"",""b"', "é 箱\x00", '"' + 'a,""' * 9000 + '"'],
        ['"open'],
    ),
]
NAMES = [
    None,
    " ",
    "Ann Lee",
    f"\tANN{NBSP} lee\n",
    "Anne Lee",
    "Ann Le",
    "nAn Lee",
    "Zoë Lee",
    "Zoe\N{COMBINING DIAERESIS} Lee",
    "ЯН ЛИ",
    "ян л",
    "A",
    "📦📦",
    "📦b📦",
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every table in the landing folder."""
    rng = _RandomSampler(seed)
    return {
        "event_feed": rng.with_copies(_random_event(rng, n) for n in range(400)),
        "order_changes": rng.with_copies(
            _random_order_change(rng, n) for n in range(400)
        ),
        "order_lines": rng.with_copies(_random_order_line(rng, n) for n in range(500)),
        "order_export": _random_order_export(rng),
        "payment_messages": [_random_payment_message(rng, n) for n in range(400)],
        "customer_snapshots": [_random_customer(rng, n) for n in range(160)],
        "product_master": [_random_product(rng, n) for n in range(-2, 38)],
        "product_categories": [
            (
                n,
                rng.choice([None, 99, n, n - 1, n - 1, n - 1, rng.randrange(20)]),
                f"c{n % 7} ",
            )
            for n in range(20)
        ],
        "erasure_requests": [(n, rng.key(40), rng.time()) for n in range(12)],
        "countries": [
            ("XA", "Aland", "NORTH"),
            ("XB", "", None),
            ("xc", "Cland", "SOUTH"),
        ],
        "fx_rates": [
            (
                n,
                rng.choice(["USD", "EUR", "usd"]),
                rng.choice(DAYS[3:8]),
                rng.decimal(_RATES),
            )
            for n in range(20)
        ],
        **_random_star_schema_tables(rng),
        "customer_late_extracts": [
            (
                n,
                rng.choice(DAYS[2:8]),
                *_random_customer(rng, n)[2:],
                rng.choice(ANCHOR_TIMES[1:6:2]),
            )
            for n in range(300)
        ],
    }


_RATES = [None, "1.005000", "0.500000", "144.085454"]


class _RandomSampler(random.Random):
    def key(self, upper_bound: int, nullable: bool = True) -> int | None:
        if nullable and self.random() < 0.08:
            return None
        return 1 if self.random() < 0.35 else self.randrange(-2, upper_bound)

    def time(self) -> datetime:
        step = self.choice(
            [timedelta(minutes=30), timedelta(minutes=30), timedelta(days=1)]
        )
        jitter = self.choice([0, 0, 0, 1, -1]) * MICROSECOND
        return self.choice(ANCHOR_TIMES) + self.randint(-1, 2) * step + jitter

    def decimal(self, values: list[str | None]) -> Decimal | None:
        value = self.choice(values)
        return None if value is None else Decimal(value)

    def mostly(
        self, common_values: list, edge_cases: list, edge_case_rate: float = 0.15
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else common_values
        )

    def with_copies(self, rows) -> list:
        rows = list(rows)
        rows += self.choices(rows, k=30) + rows[:1] * 40
        self.shuffle(rows)
        return rows


def _random_json_object(rng: _RandomSampler, fields: dict[str, str]) -> str:
    sampled_fields = [
        f'"{name}" : {value}' for name, value in fields.items() if rng.random() < 0.95
    ]
    rng.shuffle(sampled_fields)
    return rng.choice(["", " \t"]) + "{" + ",".join(sampled_fields) + "} "


def _random_event(rng: _RandomSampler, event_id: int) -> tuple:
    received_at = rng.time()
    delay = timedelta(minutes=rng.choice([0, 0, 30, 60, 120, 120, -5, -5, 3000]))
    delay += rng.choice([0, 0, 1, -1]) * MICROSECOND
    field_names = ("k", "K", "device", "campaign")
    props = _random_json_object(
        rng, {name: rng.choice(JSON_VALUES) for name in field_names}
    )
    return (
        event_id,
        rng.mostly(
            [received_at - delay], [None, datetime(1970, 1, 1), datetime(2999, 1, 1)]
        ),
        received_at,
        rng.key(50),
        rng.choice(
            [
                None,
                "view",
                "click",
                "purchase",
                "purchase",
                "Purchase",
                "signup",
                "error",
            ]
        ),
        rng.key(45),
        rng.decimal(AMOUNTS),
        rng.mostly([props], [*NOT_JSON_OBJECTS, "{}"], 0.3),
    )


def _random_order_change(rng: _RandomSampler, change_id: int) -> tuple:
    return (
        change_id,
        rng.key(150, nullable=False),
        rng.choice("IIUUUUDd"),
        rng.time(),
        rng.time(),
        rng.key(50),
        rng.choice(DAYS),
        rng.choice(STATUSES),
        rng.choice([None, "1-URGENT", 'é\t"\\']),
        rng.decimal([*AMOUNTS, "9999999999.99"]),
        rng.decimal([*AMOUNTS, "-9999999999.99"]),
        rng.choice([None, "EUR", "USD", "USD", "usd", "GBP"]),
    )


def _random_order_line(rng: _RandomSampler, version_id: int) -> tuple:
    order_id = rng.key(170, nullable=False)
    return (
        version_id,
        order_id,
        rng.randrange(150 if order_id == 1 else 3),
        rng.key(45),
        rng.mostly([1, 2, 3], [None, 0, -1, 2**31 - 1]),
        rng.decimal([*AMOUNTS, "9999999999.99"]),
        rng.decimal(FRACTIONS),
        rng.decimal(FRACTIONS),
        rng.mostly(["N", "A", "R"], [None, "r", "", "📦", "\N{FULLWIDTH TILDE}"]),
        rng.choice(DAYS),
        rng.time(),
        rng.time(),
    )


def _random_order_export(rng: _RandomSampler) -> list[tuple]:
    def random_record() -> str:
        return ",".join(
            rng.mostly(valid, invalid, 0.1) for valid, invalid in CSV_FIELDS
        )

    edge_case_lines = [
        "",
        " ",
        "#",
        "order_id,x",
        "order_id",
        "#COUNT,x",
        "#COUNT,7",
        "1,2",
        ",,,,,,",
    ]
    large_file = [rng.mostly([random_record()], edge_case_lines) for _ in range(300)]
    small_file = [
        "order_id,customer_id",
        random_record(),
        random_record(),
        "#COUNT,9",
        "#COUNT,002",
    ]
    lines_by_file = {
        "large": large_file,
        "Large": large_file,
        "large, two lines swapped": [*large_file[:-2], large_file[-1], large_file[-2]],
        "small": small_file,
        "📦": small_file,
        "small with a repeat": [*small_file, small_file[1]],
        "cut short": small_file[:2],
        "padded trailer": ["#COUNT,0 "],
        "marked": ["\N{BYTE ORDER MARK}1,2,NEW,1.00,2024-01-01,,"],
    }
    interleaved_names = [name for name, lines in lines_by_file.items() for _ in lines]
    rng.shuffle(interleaved_names)
    interleaved_names.sort(key=lambda name: name != "marked")
    line_iterators = {name: iter(lines) for name, lines in lines_by_file.items()}
    return [
        (3 * n, name, next(line_iterators[name]))
        for n, name in enumerate(interleaved_names)
    ]


def _random_payment_message(rng: _RandomSampler, message_id: int) -> tuple:
    fee = _random_json_object(
        rng, {"code": rng.choice(JSON_VALUES), "cents": rng.choice(JSON_VALUES)}
    )
    fields = {
        "payment_ref": f'"P{rng.randrange(120)}"',
        "kind": rng.choice(['"capture"', '"capture"', '"refund"', '"Refund"']),
        "amount_cents": rng.choice(["1010", "1010", "-5", "0"]),
        "paid_at": json.dumps(rng.mostly(PAID_TIMES, INVALID_TIMES, 0.4)),
        "method": rng.choice(JSON_VALUES[-3:]),
        "fees": f"[{fee},{rng.choice(JSON_VALUES)}]",
        rng.choice(["", "a.b", r"q\"", "é", "\\" + "u00e9"]): rng.choice(JSON_VALUES),
    }
    payload = _random_json_object(
        rng, {name: rng.mostly([v], JSON_VALUES) for name, v in fields.items()}
    )
    return (
        message_id,
        rng.choice(["q", "q", "Q", "q "]),
        rng.choice([0, 0, 2**62]) + rng.randrange(-20, 80),
        rng.key(170),
        rng.time(),
        rng.mostly([payload, payload, "{}"], NOT_JSON_OBJECTS, 0.2),
    )


def _random_customer(rng: _RandomSampler, row_id: int) -> tuple:
    customer_id = rng.key(45, nullable=False)
    attribute_rng = _RandomSampler(customer_id) if rng.random() < 0.6 else rng
    edge_case_emails = [None, "", "  ", "n/a", "@", "a@b@c", "a b@c", f"{NBSP}x@y\t"]
    invalid_dates = ["29.02.2023", "1.2.2024", "0000-01-01"]
    return (
        row_id,
        rng.choice([date(2024, month, 1) for month in (1, 2, 3, 4, 5, 7)]),
        customer_id,
        attribute_rng.choice(NAMES),
        attribute_rng.mostly(
            [f" U{attribute_rng.randrange(90)}@Example.org"], edge_case_emails, 0.4
        ),
        attribute_rng.mostly(
            [f"+999 {attribute_rng.randrange(150):04d}"],
            [None, " ", "123456", "١٢٣٤٥٦٧"],
            0.4,
        ),
        attribute_rng.choice([None, "", "00-1", "00-1", "00-1", " 00-1"]),
        attribute_rng.choice([None, "XA", " xa ", "XB", "xc", "\tXA", ""]),
        attribute_rng.choice([None, "", " ", "HOME", "WORK"]),
        attribute_rng.choice(
            [None, " ", " -1.5 ", "7", "1.234", "1.", ".5", "1e2", "9" * 11, "7\n"]
        ),
        attribute_rng.choice(
            [None, "2024-02-29", " 29.02.2024", "01.01.0001", *invalid_dates]
        ),
        attribute_rng.choice([None, "", " Y", "FALSE", "0", "maybe", "yeſ", "no\n"]),
    )


def _random_product(rng: _RandomSampler, product_id: int) -> tuple:
    package_fields = ("length_cm", "width_cm", "height_cm", "weight_g")
    package = {
        name: rng.mostly([5, 20, 400], [None, 0, -3, 2**31 - 1])
        for name in package_fields
    }
    return (
        product_id,
        rng.choice([None, "  ", "sk-1", " SK-1 ", "\tSK-1", f"SK-{product_id}"]),
        rng.choice(NAMES),
        rng.choice([None, "", "Brand#1"]),
        rng.key(24),
        rng.decimal(AMOUNTS),
        rng.mostly(
            [product_id + 1], [None, None, 99, product_id, product_id - 3], 0.35
        ),
        rng.mostly([package], [None]),
        None,
    )


def _random_star_schema_tables(rng: _RandomSampler) -> dict[str, list]:
    prices = [
        None,
        NAN,
        INFINITY,
        -INFINITY,
        1e10,
        9999999999.994,
        1.005,
        -2.675,
        0.1,
        100.0,
    ]
    return {
        "nation": [(0, "A", 0), (1, "B", 0), (2, "B", 1)],
        "customer": [
            (n, rng.choice(NAMES), rng.key(4), rng.choice(prices), rng.choice(STATUSES))
            for n in range(10)
        ],
        "supplier": [
            (n, rng.choice(NAMES), rng.key(4), rng.choice(prices)) for n in range(5)
        ],
        "orders": [
            (
                n,
                rng.key(12),
                " o",
                rng.choice(prices),
                rng.mostly([rng.time()], [None]),
                None,
            )
            for n in range(200)
        ],
        "lineitem": rng.with_copies(
            {
                "l_orderkey": rng.key(220, nullable=False),
                "l_quantity": rng.choice([None, NAN, -INFINITY, 23.9, 24.0, 1.0]),
                "l_extendedprice": rng.choice(prices),
                "l_discount": rng.choice(
                    [None, NAN, INFINITY, 0.05, 0.049, 0.125, 99.995, 0.0]
                ),
                "l_returnflag": rng.choice([None, "R", "r", "R ", "N"]),
                "l_shipdate": rng.time(),
            }
            for _ in range(400)
        ),
        "events": rng.with_copies(
            (
                n,
                rng.mostly([rng.time()], [None]),
                rng.key(9),
                rng.choice(STATUSES),
                1.0,
                None,
            )
            for n in range(100)
        ),
    }
