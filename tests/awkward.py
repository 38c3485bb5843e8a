"""Generate small extracts with edge cases and malformed records.

All data is synthetic, including the names, addresses and corrupt lines.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from salestrata.datasets import CUSTOMERS, ORDERS, PRODUCTS
from salestrata.sources.archive import ARCHIVE_SCHEMA

NAN, INF = float("nan"), float("inf")
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
SCHEMAS = {
    "order_loads": ORDERS.history_schema,
    "order_batch": ORDERS.history_schema,
    "customer_loads": CUSTOMERS.history_schema,
    "product_loads": PRODUCTS.history_schema,
    "order_csv_lines": ARCHIVE_SCHEMA,
    "customer_csv_lines": ARCHIVE_SCHEMA,
    "product_csv_lines": ARCHIVE_SCHEMA,
    "order_json_lines": ARCHIVE_SCHEMA,
}

# Loads at and just after the reporting cutoffs, and in the daylight saving time gap.
LOAD_TIMESTAMPS = [
    datetime(2026, 1, 2, 2),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 4, 1, 2),
    datetime(2026, 4, 1, 2, 0, 0, 1),
    datetime(2026, 4, 30, 2),
    datetime(2026, 5, 1, 2),
    datetime(2026, 6, 1, 2),
    datetime(2026, 6, 30, 2),
]
ORDER_TIMESTAMPS = [
    None,
    datetime(1, 1, 1),
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(9999, 11, 30, 23, 59, 59),
    *LOAD_TIMESTAMPS,
    *(
        load_ts - timedelta(hours=hours)
        for load_ts in LOAD_TIMESTAMPS
        for hours in (3, 27)
    ),
]
PRICES = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -19.99,
    0.125,
    -0.125,
    1.005,
    9.99,
    10.0,
    500.0,
    1000.0,
    1e9,
]
NAMES = [
    None,
    "",
    " ",
    "Ann",
    "ann ",
    "～",
    "\U0001f600",
    "é",
    'A "B", C',
    "a\\",
    "NULL",
]
EMAILS = [
    None,
    "",
    "n/a",
    "a@x.test",
    " A@X.test ",
    "İ@x.test",
    "i@x.test",
    "b@x.test\xa0",
]
INTEGER_STRINGS = (
    "+007|2.7|-2.7| 3 |2.|.5|1e2|0x1F|٣|\t4|NULL|  |3000000000|9007199254740993.9"
    "|9223372036854775807|9223372036854775808|-9223372036854775808|1,000|"
).split("|")
PRICE_STRINGS = (
    "nan|NAN|-NaN|inf|Infinity|1e999|1E+2|5.|.5|5d|5f|$5|1,299.00| 7.25 |0x1|".split(
        "|"
    )
)
TIMESTAMP_STRINGS = [
    "2026-07-03",
    " 2026-07-03T10:00:00 ",
    "2026-07-03 23:30:00.5-01:30",
    "2026-07-03T00:10:00+05:45",
    "2026-07-03T23:50:00-00:30",
    "2026-07-03T10:00:00.123456Z",
    "2026-03-08 02:30:00",
]
INVALID_TIMESTAMP_STRINGS = [
    "2026-02-30",
    "2026-07-03 24:00:00",
    "2026-07-03 10:00:60",
    "2026-07-03 10:00",
    "2026-7-3",
    "2026",
    "2026-07-03Z",
    "2026-07-03 10:00:00.1234567",
    "2026-07-03 10:00:00+25:00",
    "2026-07-03 10:00:00 UTC",
    "now",
    "",
]
JSON_LINES = [
    '{"order_id": 9007199254740993, "quantity": 2.7, "unit_price": 1e2, "order_ts": "2026-07-03"}',
    '{"order_id": "+007", "Customer_ID": 5, "quantity": true, "unit_price": "NaN"}',
    ' {"gift": {"order_id": 1}, "order_id": 3300000009.0, "product_id": [1], "order_ts": 5} ',
    '{"remark": "\\"order_id\\": 5, }", "customer_id": null, "unit_price": {"amount": 2}}',
    '{"order_id": 1, "quantity": 3000000000, "order_ts": "2026-07-03T00:10:00+05:45"}',
    "{\r}",
    '{"order_id": 1, "quantity"',
    '{"order_id": 1} trailing',
    '{"order_id": 1}{"order_id": 2}',
    '{"order_id": 1},{"order_id": 2}',
    '{"order_id": 1}]',
    '{"order_id":1}],"x":[',
    '{"order_id":2}],"closed":true}',
    '{"order_id":3},{"_seal":"0"}]}',
    '[{"order_id": 1}]',
    "{'order_id': 1}",
    '{"order_id": 01}',
    *("[]", "null", "12", '"text"', "\t", "  ", ""),
]


def write_extract(folder, **tables):
    """Write an extract from lists of row tuples. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        fields = [field.split() for field in ddl.split(", ")]
        schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")
    return str(folder)


def make_archive_rows(files, first_line=1):
    """Build archive rows from a mapping of file name to lines, with deliveries five days apart."""
    return [
        (
            name,
            line_number,
            datetime(2026, 7, 4, 2, 0, 0, 250) + timedelta(days=5 * (i % 5)),
            line,
        )
        for i, (name, lines) in enumerate(files.items())
        for line_number, line in enumerate(lines, first_line)
    ]


def format_csv_line(fields, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_history_tables(choose):
    def generate_rows(count, load_times, *choices):
        rows = [
            (*map(choose, choices), choose(load_times), choose(["a.csv", "b.csv"]))
            for _ in range(count)
        ]
        return rows + rows[:20]

    customer_ids = [None, -1, 0, *range(1, 25), 2**63 - 1]
    product_ids = [None, -5, *range(1, 15)]
    order_values = (
        [None, -(2**63), *range(250)],
        [*customer_ids, *customer_ids[1:], 999, *[1] * 20],
        [*product_ids, 99],
        [None, 0, -2, 6, 250, *[1, 2, 5] * 20],
        [*PRICES, *[19.99, 25.0, 499.99] * 20],
        ORDER_TIMESTAMPS,
    )
    emails = [*EMAILS, *(f"{n}@x.test" for n in range(150))]
    regions = [None, "", "North", "north", "South", "South\xa0"]
    signup_dates = [None, date(1970, 1, 1), date(2026, 1, 31), date(2026, 4, 1)]
    categories = [None, "", "Apparel", "apparel", "Footwear"]
    return {
        "order_loads": generate_rows(900, LOAD_TIMESTAMPS, *order_values),
        "order_batch": generate_rows(
            80,
            [*LOAD_TIMESTAMPS[-3:], datetime(2026, 7, 1)],
            range(200, 280),
            *order_values[1:],
        ),
        "customer_loads": generate_rows(
            70, LOAD_TIMESTAMPS, customer_ids, NAMES, emails, regions, signup_dates
        ),
        "product_loads": generate_rows(
            50, LOAD_TIMESTAMPS[:2], product_ids, NAMES, categories, PRICES
        ),
    }


def _generate_delivery_tables(choose, timestamps):
    def generate_lines(count, *choices):
        quoting_modes = [csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
        return [
            format_csv_line(map(choose, choices), choose(quoting_modes))
            for _ in range(count)
        ]

    def oversample_valid(valid_values, edge_cases):
        return [
            *edge_cases,
            *list(valid_values) * (40 * len(edge_cases) // len(valid_values)),
        ]

    header = ",".join(ORDERS.columns)
    ids = [*INTEGER_STRINGS, *range(300)]
    values = (
        oversample_valid(range(1, 20), INTEGER_STRINGS),
        INTEGER_STRINGS,
        oversample_valid(range(1, 6), INTEGER_STRINGS),
        oversample_valid(["19.99", "250"], PRICE_STRINGS),
        timestamps,
    )
    valid_line = "500,1,2,3,4.5,2026-07-02 10:00:00"
    order_files = {
        "till.csv": [
            header,
            *generate_lines(700, ids, *values),
            "",
            "   ",
            "\t",
            ",",
            '""',
            "#1",
            header,
        ],
        "_hidden = 100%+a/b é.csv": [header, *generate_lines(300, ids, *values)],
        "prices.csv": [
            header,
            *(format_csv_line(["x", 1, 1, 1, price]) for price in PRICE_STRINGS),
        ],
        "007": [header, valid_line, valid_line, valid_line + ",surplus" * 30],
        "header_only.csv": [header],
        "blank_header.csv": ["  ", valid_line],
        "reordered.csv": [",".join(reversed(ORDERS.columns)), "2026-07-02,4,+3,2,,600"],
        "repeated_name.csv": [f'{header},,"order_id"', f"{valid_line},x,y"],
        "renamed.csv": [f'Z,"a,b", {header},Z', "x,,1,2,3,4.0,5,2026-07-02"],
        "added.csv": [
            f"{header}, Coupon_Code ,É,é,a.b,revenue,coupon_code",
            valid_line + ",B,1,2" * 2,
        ],
        "coupons.csv": [
            f"{header},channel,coupon_code",
            f"{valid_line},web",
            f'7{valid_line},,"a, b"',
        ],
    }
    names = [name or "" for name in NAMES]
    signup_dates = TIMESTAMP_STRINGS + INVALID_TIMESTAMP_STRINGS
    customer_lines = generate_lines(
        150, [*INTEGER_STRINGS, *range(15)], names, names, names, signup_dates
    )
    customer_lines += [
        format_csv_line([100 + i, f"{char}a{char}b{char}", char], quoting)
        for i, char in enumerate("\0\r\x0b\x1a\x85\u2028\ufeff\uffff\\")
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    ]
    customer_lines += [
        "\ufeff5,marked",
        "\0,null first",
        "6,bare\rreturn",
        "7,wide" + "," * 300_000,
    ]
    product_lines = generate_lines(
        60, INTEGER_STRINGS, [*names, "long " * 30_000], names, PRICE_STRINGS
    )
    return {
        "order_csv_lines": make_archive_rows(order_files)
        + make_archive_rows({"headless.csv": [valid_line]}, first_line=7),
        "customer_csv_lines": make_archive_rows(
            {"crm.csv": ["customer_id,name", *customer_lines, "77,Short"]}
        ),
        "product_csv_lines": [
            *make_archive_rows(
                {"goods.csv": [",".join(PRODUCTS.columns), *product_lines]}
            ),
            ("goods.csv", 10**12, LOAD_TIMESTAMPS[1], "5,sent at another time"),
        ],
        "order_json_lines": make_archive_rows(
            {"app.jsonl": JSON_LINES, "blank.jsonl": ["", " "]}
        ),
    }


def write_edge_case_extract(folder, seed=1, with_invalid_timestamps=False):
    """Write an extract containing ties, nulls, extreme values and malformed files."""
    choose = random.Random(seed).choice
    timestamps = (
        TIMESTAMP_STRINGS + INVALID_TIMESTAMP_STRINGS
        if with_invalid_timestamps
        else TIMESTAMP_STRINGS
    )
    return write_extract(
        folder,
        **_generate_history_tables(choose),
        **_generate_delivery_tables(choose, timestamps),
    )
