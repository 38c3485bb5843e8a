"""End-to-end tests for the nightly job: outputs, data quality gates and crash recovery."""

from datetime import date

import pytest

from salestrata.datasets import CUSTOMERS, ORDERS
from salestrata.plans import incremental, marts, repairs
from salestrata.plans.nightly import NightlyRun, RetriesExhausted
from salestrata.quality.gate import GateFailure
from salestrata.sources.histories import read_bronze_history
from salestrata.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.shop import (
    CORRECTION,
    INITIAL_ORDERS,
    inject_publish_failure,
    customer_rows,
    deliver,
    write_sample_delivery,
    make_order_row,
    order_rows,
)

# Both 260.00 and 275.00 are rounded up from exact half cents.
EXPECTED_FACT_ROWS = [
    (date(2026, 2, 1), 2, 519.99, 260.0, 2, 519.99),
    (date(2026, 2, 3), 1, 30.0, 30.0, 1, 275.0),
]
EXPECTED_CUSTOMER_ROWS = [
    (10, 500.0, 1, "Silver"),
    (11, 19.99, 1, "Bronze"),
    (12, 0.0, 0, "Bronze"),
]

parametrize_load_modes = pytest.mark.parametrize(
    "only_new_loads", [False, True], ids=["rebuild", "merge"]
)


class SimulatedCrash(BaseException):
    """Simulates a process crash by bypassing the job's exception handlers."""


@pytest.fixture
def both_nights(landing):
    deliver(write_sample_delivery(landing), ORDERS, CORRECTION, day=5)
    return landing


def assert_marts_match_expected(warehouse):
    assert_same_rows(warehouse.mart("fct_daily_sales").read(), EXPECTED_FACT_ROWS)
    assert_same_rows(
        warehouse.mart("dim_customers").read().drop(*CUSTOMERS.attributes),
        EXPECTED_CUSTOMER_ROWS,
    )


@parametrize_load_modes
def test_correction_in_second_run_supersedes_original(
    warehouse, landing, only_new_loads
):
    for day, orders in ((4, INITIAL_ORDERS), (5, CORRECTION)):
        landing_dir = write_sample_delivery(landing / str(day), orders, day)
        NightlyRun(
            warehouse, landing_dir, str(day), only_new_loads=only_new_loads
        ).run()

    assert_marts_match_expected(warehouse)
    assert warehouse.bronze("orders").read().count() == 6


@pytest.mark.parametrize("database", [None, "shop"])
def test_sql_names_resolve_to_latest_table_version(spark, tmp_path, landing, database):
    warehouse = Warehouse(spark, str(tmp_path / "named"), database, session_views=True)
    NightlyRun(warehouse, write_sample_delivery(landing), "1").run()
    deliver(landing, ORDERS, CORRECTION, day=5)
    second_run = NightlyRun(warehouse, landing, "2")

    second_run.run(until="gold")
    assert_same_rows(
        spark.table(warehouse.sql_name("stg_daily_sales")),
        [r[:5] for r in EXPECTED_FACT_ROWS],
    )
    assert second_run.run() == ["marts"]
    assert_same_rows(
        spark.table(warehouse.sql_name("fct_daily_sales")), EXPECTED_FACT_ROWS
    )
    assert second_run.run() == []


@pytest.mark.parametrize(
    "table, step",
    [("bronze.customers", "bronze.customers"), ("silver.orders", "silver")],
)
def test_crashed_run_resumes_without_duplicates(
    warehouse, both_nights, monkeypatch, table, step
):
    inject_publish_failure(monkeypatch, table, SimulatedCrash, after=True)
    with pytest.raises(SimulatedCrash):
        NightlyRun(warehouse, both_nights, "1").run()
    assert not warehouse.gold("daily_sales").exists()

    assert NightlyRun(warehouse, both_nights, "1").run()[0] == step

    assert_marts_match_expected(warehouse)
    assert [
        warehouse.bronze(name).read().count() for name in ("orders", "customers")
    ] == [6, 3]


def test_failed_step_is_retried_twice(warehouse, both_nights, monkeypatch):
    inject_publish_failure(monkeypatch, "bronze.orders", times=2)
    assert NightlyRun(warehouse, both_nights, "1").run("bronze.orders") == [
        "bronze.orders"
    ]


def test_attempts_are_counted_across_restarts(warehouse, both_nights, monkeypatch):
    inject_publish_failure(monkeypatch, "bronze.orders", times=3)
    for _ in range(2):
        with pytest.raises(RetriesExhausted):
            NightlyRun(warehouse, both_nights, "1").run()
    assert not warehouse.bronze("customers").exists()


def test_empty_delivery_fails_run_and_keeps_earlier_appends(warehouse, both_nights):
    deliver(both_nights, CUSTOMERS, ["", "  "])
    with pytest.raises(GateFailure, match="bronze.customers: not_empty"):
        NightlyRun(warehouse, both_nights, "1").run()
    written = [
        warehouse.bronze(name).exists() for name in ("orders", "customers", "products")
    ]
    assert written == [True, False, False]


@parametrize_load_modes
def test_gate_failure_preserves_previous_table_versions(
    warehouse, both_nights, only_new_loads
):
    NightlyRun(warehouse, both_nights, "1", only_new_loads=only_new_loads).run()
    deliver(both_nights, ORDERS, ["8,guest,100,1,10,2026-02-05"], day=6)
    table_names = (
        "silver.orders",
        "silver.customers",
        "gold.daily_sales",
        "gold.customer_ltv",
    )
    folders_before = [warehouse.table(name).contents().folders for name in table_names]

    with pytest.raises(
        GateFailure, match=r"silver.orders: null_rate\(customer_id\) observed 25"
    ):
        NightlyRun(warehouse, both_nights, "2", only_new_loads=only_new_loads).run()

    assert [
        warehouse.table(name).contents().folders for name in table_names
    ] == folders_before
    assert warehouse.silver("orders").unused_folders() == []


def test_corrected_delivery_succeeds_after_repeated_gate_failures(warehouse, landing):
    job = NightlyRun(
        warehouse,
        write_sample_delivery(landing, ["1,,100,5,100,2026-02-01"], day=3),
        "1",
    )
    for _ in range(4):
        with pytest.raises(GateFailure, match="null_rate"):
            job.run()
    assert warehouse.bronze("orders").read().count() == 1

    deliver(write_sample_delivery(landing), ORDERS, CORRECTION, day=5)
    job.run()

    assert_marts_match_expected(warehouse)


@parametrize_load_modes
def test_rolled_back_load_is_excluded_from_later_runs(
    warehouse, landing, only_new_loads
):
    first_dir = write_sample_delivery(landing / "1")
    second_dir = write_sample_delivery(landing / "2", CORRECTION, day=6)
    deliver(first_dir, ORDERS, ["2,,100,1,,2026-02-01"], day=5)
    NightlyRun(warehouse, first_dir, "1").run("bronze.products")
    repairs.roll_back_bad_loads(
        warehouse, read_bronze_history(warehouse, ORDERS), max_null_pct=50
    )

    NightlyRun(warehouse, second_dir, "2", only_new_loads=only_new_loads).run()

    assert_marts_match_expected(warehouse)


def test_incremental_refresh_recovers_from_silver_overwrite(warehouse, both_nights):
    NightlyRun(warehouse, both_nights, "1", only_new_loads=True).run("refresh")
    orders = warehouse.silver("orders")
    orders.replace(orders.read().filter("order_id = 1"))

    incremental.catch_up(warehouse)

    assert_same_rows(
        warehouse.gold("daily_sales").read(), [row[:5] for row in EXPECTED_FACT_ROWS]
    )


def test_warehouses_in_same_session_are_isolated(spark):
    with_views = Warehouse.scratch(spark, session_views=True)
    without_views = Warehouse.scratch(spark)
    for price, warehouse in ((1.0, with_views), (2.0, without_views)):
        batch_dfs = order_rows(spark, make_order_row(1, price=price)), customer_rows(
            spark, 10
        )
        incremental.apply_batch(
            warehouse, *batch_dfs, create=("daily_sales", "customer_ltv")
        )
        marts.run(warehouse)

    assert spark.table("stg_daily_sales").first().total_revenue == 1.0
    assert without_views.mart("fct_daily_sales").read().first().total_revenue == 2.0


def test_null_order_date_sorts_first_in_gold_and_skips_only_fact_table(
    warehouse, both_nights
):
    deliver(both_nights, ORDERS, ["8,10,100,1,10,pending"], day=6)

    with pytest.raises(
        GateFailure, match=r"stg_daily_sales: not_null\(sales_date\)"
    ) as exc_info:
        NightlyRun(warehouse, both_nights, "1").run()

    statuses = [result.status for result in exc_info.value.verdicts]
    assert statuses == ["fail", "pass", "pass", *["skipped"] * 3, *["pass"] * 3]
    order_dates = [
        row.order_date for row in warehouse.gold("daily_sales").read().collect()
    ]
    assert order_dates == [None, *(row[0] for row in EXPECTED_FACT_ROWS)]
    assert warehouse.mart("dim_customers").exists()
    assert not warehouse.mart("fct_daily_sales").exists()
