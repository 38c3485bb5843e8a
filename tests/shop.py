"""Helpers for building sample CSV files and Bronze rows, and for injecting write failures."""

import os
from datetime import datetime, timezone
from pathlib import Path

from salestrata.datasets import CUSTOMERS, ORDERS, PRODUCTS
from salestrata.sources.tables import Table

INITIAL_ORDERS = [
    "1,10,100,2,100.00,2026-02-01 09:00:00",
    "2,11,100,1,19.99,2026-02-01 23:59:59",
    "3,99,101,3,10.00,2026-02-03 00:00:00",
    "x,10,100,1,10.00,2026-02-01 10:00:00",
    ",10,100,1,10.00,2026-02-01 10:00:00",
]
CORRECTION = ["1,10,100,5,100.00,2026-02-01 09:00:00"]


def deliver(landing, dataset, lines, day=4, name=None, header=None):
    """Write a CSV landing file with its mtime set to 02:00 UTC on ``day`` of February 2026."""
    path = Path(landing.path, name or f"{dataset.name}/{day}.csv")
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join([header or ",".join(dataset.columns), *lines, ""]), encoding="utf-8"
    )
    arrival_ts = datetime(2026, 2, day, 2, tzinfo=timezone.utc).timestamp()
    os.utime(path, (arrival_ts, arrival_ts))


def write_sample_delivery(landing, orders=INITIAL_ORDERS, day=4):
    customers = [f"{n},Name {n},c{n}@x.test,North,2025-01-01" for n in (10, 11, 12)]
    deliver(landing, ORDERS, orders, day)
    deliver(landing, CUSTOMERS, customers, day)
    deliver(landing, PRODUCTS, ["100,Cap,Apparel,100", "101,Sock,Footwear,10"], day)
    return landing


def make_order_row(order_id, customer_id=10, price=10.0, sold=(2, 1), loaded=(3, 1)):
    """Build a Bronze order row; ``sold`` and ``loaded`` are (month, day) tuples in 2026."""
    order_ts = datetime(2026, *sold) if sold else None
    return (
        order_id,
        customer_id,
        100,
        1,
        price,
        order_ts,
        datetime(2026, *loaded, 2),
        "orders.csv",
    )


def order_rows(spark, *rows):
    return spark.createDataFrame(rows, ORDERS.history_schema)


def customer_rows(spark, *ids, region="North", loaded=(3, 1)):
    rows = [
        (n, None, None, region, None, datetime(2026, *loaded, 2), "crm.csv")
        for n in ids
    ]
    return spark.createDataFrame(rows, CUSTOMERS.history_schema)


def inject_publish_failure(
    monkeypatch, table_name, error_type=OSError, times=1, after=False
):
    """Make a table's next ``times`` publish calls raise, either before or after committing."""
    original_publish = Table.publish
    remaining_failures = [None] * times

    def flaky_publish(table, *args):
        should_fail = table.name == table_name and bool(remaining_failures)
        if after or not should_fail:
            original_publish(table, *args)
        if should_fail:
            remaining_failures.pop()
            raise error_type("made-up failure")

    monkeypatch.setattr(Table, "publish", flaky_publish)
