"""Tests for the built-in jobs on small synthetic datasets with hand-computed expected results."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import hll_sketch_estimate

from salestrata.datasets import CUSTOMERS, ORDERS, PRODUCTS
from salestrata.plans import bronze, gold, marts, privacy, repairs, screening, silver
from salestrata.queries import (
    audits,
    checks,
    ingestion,
    layers,
    reports,
    runs,
    timeline,
)
from salestrata.sources.archive import ARCHIVE_SCHEMA
from tests.awkward import make_archive_rows, write_extract
from tests.comparing import assert_same_rows
from tests.shop import inject_publish_failure, customer_rows, make_order_row, order_rows

ORDER_HEADER = ",".join(ORDERS.columns)


def day(month, number):
    return date(2026, month, number)


def make_load_timestamp(month, number):
    return datetime(2026, month, number, 2)


def product(loaded, price=10.0, category="Apparel", number=100):
    return number, "Cap", category, price, make_load_timestamp(*loaded), "products.csv"


def customer(loaded, region="North", number=10):
    return (
        number,
        "Ann",
        "ann@x.test",
        region,
        date(2025, 1, 1),
        make_load_timestamp(*loaded),
        "crm.csv",
    )


def files(dataset, *batches):
    """Build archive rows for one CSV file per batch, arriving on 4, 9, 14 and 19 July."""
    header = ",".join(dataset.columns)
    return make_archive_rows(
        {f"{i}.csv": [header, *lines] for i, lines in enumerate(batches)}
    )


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_extract(tmp_path, **tables))


@pytest.mark.parametrize(
    "prices, total", [((1e17, 10.0), 1e17 + 16), ((5e16, 5e16), 1e17)]
)
def test_daily_sales_sums_very_large_amounts(run, prices, total):
    loads = [
        make_order_row(order_id, price=price) for order_id, price in enumerate(prices)
    ]
    sales_df = run(layers.gold_daily_sales, order_loads=loads)
    assert_same_rows(sales_df, [(day(2, 1), 2, total, total / 2, 1)])


def test_calendar_daily_sales_handles_first_week_and_outlier_dates(run):
    price_by_date = {(7, 1): 70.0, (7, 3): 20.0, (7, 8): 10.0, (12, 24): 5.0, None: 1.0}
    loads = [
        make_order_row(i, price=price, sold=sold)
        for i, (sold, price) in enumerate(price_by_date.items())
    ]
    no_sales_days = zip((2, 4, 5, 6, 7), (35.0, 22.5, 18.0, 15.0, 12.86))
    expected = [
        (day(7, 1), 1, 70.0, 70.0, None),
        (day(7, 3), 1, 20.0, 30.0, None),
        *(
            (day(7, day_of_month), 0, 0.0, moving_avg, None)
            for day_of_month, moving_avg in no_sales_days
        ),
        (day(7, 8), 1, 10.0, 4.29, -60.0),
        (day(12, 24), 1, 5.0, 5.0, None),
        (None, 1, 1.0, 1.0, None),
    ]
    assert_same_rows(run(reports.calendar_daily_sales, order_loads=loads), expected)


def test_missing_loads_reports_gaps_and_stale_or_empty_feeds(run):
    orders = [make_order_row(1, loaded=(3, load_day)) for load_day in (6, 9, 10)]
    assert_same_rows(
        run(
            checks.dq_missing_loads,
            order_loads=orders,
            product_loads=[product((2, 23))],
        ),
        [
            ("orders", day(3, 6), day(3, 9), 2),
            ("customers", None, None, None),
            ("products", day(2, 23), None, 2),
        ],
    )


def test_repeated_loads_flags_mostly_duplicate_load(run):
    loads = [
        make_order_row(1),
        make_order_row(2),
        *(make_order_row(order_id, loaded=(3, 2)) for order_id in (1, 2, 3, 3)),
    ]
    assert_same_rows(
        run(checks.dq_repeated_loads, order_loads=loads),
        [
            ("orders", make_load_timestamp(3, 1), 2, 0, 0.0, True),
            ("orders", make_load_timestamp(3, 2), 4, 3, 75.0, False),
        ],
    )


def test_price_drift_flags_prices_in_cents_but_not_list_price_change(run):
    price_by_day = {1: 10.0, 2: 1000.0, 4: 1000.0}
    report_df = run(
        checks.dq_price_drift,
        order_loads=[
            make_order_row(n, price=price, loaded=(3, n))
            for n, price in price_by_day.items()
        ],
        product_loads=[product((1, 2)), product((3, 3), 1000.0)],
    )
    results_df = report_df.select(F.day("_ingested_at"), "passed")
    assert_same_rows(results_df, [(1, True), (2, False), (4, True)])


def test_product_dimension_version_history_and_discounts(run):
    tables = {
        "order_loads": [
            make_order_row(1, price=8.0),
            make_order_row(2, 11, 20.0, sold=(2, 20)),
        ],
        "product_loads": [
            product((1, 2)),
            product((1, 9)),
            product((2, 6), 20.0),
            product((1, 2), number=101),
        ],
    }
    assert_same_rows(
        run(layers.dim_products, **tables).drop("product_name", "category"),
        [(100, 20.0, 2, 2, 28.0, 2, day(2, 20)), (101, 10.0, 0, 0, 0.0, 0, None)],
    )
    assert_same_rows(
        run(timeline.product_versions, **tables).drop("product_name", "category"),
        [
            (100, 1, 10.0, make_load_timestamp(1, 2), make_load_timestamp(2, 6), False),
            (100, 2, 20.0, make_load_timestamp(2, 6), None, True),
            (101, 1, 10.0, make_load_timestamp(1, 2), None, True),
        ],
    )
    discounts_df = run(reports.discounts_by_category, **tables)
    assert_same_rows(discounts_df, [(day(2, 1), "Apparel", 2, 1, 30.0, 28.0, 2 / 30)])


def test_files_to_silver_casts_types_and_keeps_latest_records(run):
    customer_lines = files(
        CUSTOMERS, ["+07,Old,,,", "x,Nobody"], ["7.9, Ann ,,north,2025-01-31T10:00:00"]
    )
    product_lines = files(
        PRODUCTS, ["1,Cap,Apparel,1e1", "2,Sock,,9"], ['2,"Sock, red",,$5']
    )
    assert_same_rows(
        run(runs.files_to_silver_customers, customer_csv_lines=customer_lines).select(
            CUSTOMERS.columns
        ),
        [(7, " Ann ", None, "north", date(2025, 1, 31))],
    )
    assert_same_rows(
        run(runs.files_to_silver_products, product_csv_lines=product_lines).select(
            PRODUCTS.columns
        ),
        [(1, "Cap", "Apparel", 10.0), (2, "Sock, red", None, None)],
    )


def test_daily_sales_includes_csv_and_json_channels(run):
    app_order_json = '{"order_id":2,"customer_id":11,"quantity":1,"unit_price":5,"order_ts":"2026-07-01"}'
    sales_df = run(
        runs.all_channels_daily_sales,
        order_csv_lines=files(ORDERS, ["1,10,100,2,10,2026-07-01"]),
        order_json_lines=make_archive_rows({"app.jsonl": [app_order_json, "broken"]}),
    )
    assert_same_rows(sales_df, [(day(7, 1), 2, 25.0, 12.5, 2)])


@pytest.mark.parametrize(
    "goods, expected", [(["100,Cap"], [(10, 510.0, 2, "Silver")]), ([], [])]
)
def test_incremental_nightly_run_requires_passing_bronze_checks(run, goods, expected):
    initial_batch = ["1,10,100,1,10,2026-07-01", "2,10,100,1,10,2026-07-02"]
    update_batch = ["2,10,100,5,100,2026-07-02"]
    dimension_df = run(
        runs.nightly_run_incremental,
        order_csv_lines=files(ORDERS, initial_batch, [], [], update_batch),
        customer_csv_lines=files(CUSTOMERS, ["10,Ann"]),
        product_csv_lines=files(PRODUCTS, goods),
    )
    assert_same_rows(dimension_df.drop(*CUSTOMERS.attributes), expected)


def test_extra_columns_propagate_to_bronze_and_coupon_report(run):
    order_fields = "10,100,1,10,2026-07-01"
    lines = make_archive_rows(
        {
            "a.csv": [
                f"{ORDER_HEADER}, Gift.Note,",
                f"1,{order_fields},hi,lost",
                f"2,{order_fields}",
            ]
        }
    )
    coupon_lines = [
        f"{ORDER_HEADER},COUPON_CODE,gift.note",
        f"2,{order_fields},SUN,x",
        f"3,{order_fields},SUN",
    ]
    lines += [
        ("b.csv", line_number, make_load_timestamp(7, 29), line)
        for line_number, line in enumerate(coupon_lines, 1)
    ]

    bronze_df = run(ingestion.bronze_keep_extra_columns, order_csv_lines=lines)
    assert_same_rows(
        bronze_df.select("order_id", "coupon_code", "extra_values"),
        [
            ("1", None, "gift.note=hi"),
            ("2", None, ""),
            ("2", "SUN", "coupon_code=SUN,gift.note=x"),
            ("3", "SUN", "coupon_code=SUN"),
        ],
    )
    assert_same_rows(
        run(runs.sales_by_coupon, order_csv_lines=lines),
        [
            (None, 1, 10.0, 1, day(7, 1), day(7, 1)),
            ("SUN", 2, 20.0, 1, day(7, 1), day(7, 1)),
        ],
    )


def test_fct_orders_assigns_point_in_time_versions_and_order_sequence(run):
    sales = [
        (10, (1, 1)),
        (10, (2, 10)),
        (10, (2, 10)),
        (10, None),
        (None, (2, 1)),
        (99, (2, 1)),
    ]
    fact_df = run(
        layers.fct_orders,
        order_loads=[
            make_order_row(i, customer_id, sold=sold)
            for i, (customer_id, sold) in enumerate(sales)
        ],
        customer_loads=[customer((1, 2)), customer((2, 5), "South")],
        product_loads=[product((1, 2))],
    )
    assert_same_rows(
        fact_df.drop("sales_date", "customer_id", "product_id", "quantity", "revenue"),
        [
            (0, 1, 1, 1, None),
            (1, 2, 1, 2, 40),
            (2, 2, 1, 3, 0),
            (3, None, None, None, None),
            (4, None, 1, None, None),
            (5, None, 1, 1, None),
        ],
    )


def test_period_to_date_comparison_is_capped_at_previous_period_end(run):
    loads = [
        make_order_row(i, sold=sold)
        for i, sold in enumerate([(2, 28), (3, 1), (3, 24), (3, 31)])
    ]
    report_df = run(reports.period_to_date_sales, order_loads=loads).filter(
        "date_source = 'given'"
    )
    assert_same_rows(
        report_df.select("period", "period_start", "total_orders", "previous_orders"),
        [
            ("day", day(3, 31), 1, 0),
            ("week", day(3, 30), 1, 1),
            ("month", day(3, 1), 3, 1),
            ("quarter", day(1, 1), 4, 0),
            ("year", day(1, 1), 4, 0),
        ],
    )


def test_mirror_customer_export_is_idempotent(spark, warehouse):
    silver.build(warehouse, CUSTOMERS, customer_rows(spark, 1, 2, 3))
    export_df = customer_rows(spark, 1, 4).union(
        customer_rows(spark, 2, region=None, loaded=(1, 1))
    )

    def sync_export():
        actions_df = repairs.mirror_customer_export(warehouse, export_df).read()
        return actions_df.select("customer_id", "action")

    assert_same_rows(
        sync_export(), [(1, "keep"), (2, "update"), (3, "delete"), (4, "insert")]
    )
    assert_same_rows(sync_export(), [(1, "keep"), (2, "keep"), (4, "keep")])
    assert_same_rows(warehouse.silver("customers").read(), export_df)


def test_retrying_failed_erasure_removes_pii_from_all_files(
    spark, warehouse, monkeypatch
):
    loads = [customer((1, 2)), customer((1, 3)), customer((1, 2), number=11)]
    warehouse.bronze("customers").append(
        spark.createDataFrame(loads, CUSTOMERS.history_schema)
    )
    silver.run(warehouse, datasets=[CUSTOMERS])
    silver.build(
        warehouse,
        ORDERS,
        order_rows(spark, make_order_row(1, 10), make_order_row(2, 11, sold=(4, 1))),
    )
    gold.run(warehouse)
    marts.run(warehouse)
    stale_write_dir = Path(
        warehouse.silver("customers").home.path, "data", "_write=old"
    )
    stale_write_dir.mkdir()

    def erase_inactive_customers():
        silver_dfs = (warehouse.silver(name).read() for name in ("customers", "orders"))
        return privacy.erase_customers(
            warehouse, privacy.find_inactive_customers(*silver_dfs, day(4, 1))
        )

    inject_publish_failure(monkeypatch, "gold.customer_ltv")
    with pytest.raises(OSError):
        erase_inactive_customers()
    assert erase_inactive_customers() == [str(stale_write_dir)]

    for table in privacy.list_pii_tables(warehouse):
        all_files_df = spark.read.parquet(
            f"{table.home.path}/data", recursiveFileLookup=True
        )
        pii_df = all_files_df.select("customer_id", "name", "email").distinct()
        assert_same_rows(pii_df, [(10, None, None), (11, "Ann", "ann@x.test")])


@pytest.fixture
def histories(spark):
    return {
        ORDERS: order_rows(
            spark,
            make_order_row(1),
            make_order_row(2, price=-1.0),
            make_order_row(3, 99),
        ),
        CUSTOMERS: customer_rows(spark, 10),
        PRODUCTS: spark.createDataFrame([product((3, 1))], PRODUCTS.history_schema),
    }


def test_quarantine_writes_clean_and_quarantined_orders(warehouse, histories):
    orders_df, *dimension_dfs = (
        silver.current(history_df, dataset) for dataset, history_df in histories.items()
    )
    screening.quarantine(
        warehouse, orders_df, *dimension_dfs, silver.measure_order_skew(orders_df)
    )

    clean_df = warehouse.silver(screening.CLEAN_ORDERS).read()
    assert sorted(clean_df.columns) == sorted(orders_df.columns)
    assert_same_rows(
        clean_df.select(orders_df.columns), [(*make_order_row(1), day(2, 1), 10.0)]
    )
    assert warehouse.silver(screening.QUARANTINED_ORDERS).read().count() == 2


def test_validation_blocks_only_the_failing_dataset(warehouse, histories):
    screening.validate_and_promote(warehouse, histories, make_load_timestamp(3, 1))
    assert [warehouse.silver(dataset.name).exists() for dataset in histories] == [
        False,
        True,
        True,
    ]


def test_ingestion_maps_reordered_columns_by_name(spark, warehouse):
    reordered_lines = [",".join(reversed(ORDERS.columns)), "2026-07-02,4.5,3,2,1,600"]
    archive_rows = make_archive_rows({"a.csv": reordered_lines, "b.csv": ["id", "1"]})
    lines_df = spark.createDataFrame(archive_rows, ARCHIVE_SCHEMA)
    table = warehouse.bronze(ORDERS.name)
    bronze.ingest_matching_files(table, ORDERS, lines_df)
    bronze_df = table.read().select(ORDERS.columns)
    assert_same_rows(bronze_df, [(600, 1, 2, 3, 4.5, datetime(2026, 7, 2))])


def test_reports_reverted_orders_and_settling_times(run):
    price_by_day = {2: 10.0, 5: 12.0, 9: 10.0}
    loads = [
        make_order_row(1, price=price, loaded=(2, load_day))
        for load_day, price in price_by_day.items()
    ]
    loads.append(make_order_row(2, loaded=(2, 2)))
    assert_same_rows(
        run(timeline.reverted_orders, order_loads=loads),
        [
            (
                1,
                make_load_timestamp(2, 2),
                make_load_timestamp(2, 5),
                make_load_timestamp(2, 9),
                "orders.csv",
                12.0,
                10.0,
            )
        ],
    )
    settling_times_df = run(timeline.order_settling_times, order_loads=loads)
    assert_same_rows(settling_times_df, [(1, 2, 1, 0.5), (8, 0, 1, 1.0)])


def test_value_corrections_suggests_only_unambiguous_matches(run):
    regions = ["north ", "north ", "Mars", "South"]
    loads = [
        customer((1, 2), region, customer_id)
        for customer_id, region in enumerate(regions)
    ]
    assert_same_rows(
        run(audits.value_corrections, customer_loads=loads).drop(
            "dataset", "column_name"
        ),
        [("north ", 2, "North"), ("Mars", 1, None)],
    )


def test_approx_unique_customers_reads_only_stored_hll_sketches(spark, run):
    sales = [(10, (2, 2)), (11, (2, 2)), (10, (2, 3))]
    loads = [
        make_order_row(order_id, customer_id, sold=sold)
        for order_id, (customer_id, sold) in enumerate(sales)
    ]
    report_df = run(reports.approx_unique_customers, order_loads=loads)

    sketches_df = spark.read.parquet(*report_df.inputFiles())
    estimated_customers = hll_sketch_estimate("buyers")
    expected = [(day(2, 2), 2, 2), (day(2, 3), 1, 1)]
    assert_same_rows(
        sketches_df.select("order_date", "orders", estimated_customers), expected
    )
    assert_same_rows(report_df.filter("grain = 'week'"), [("week", day(2, 2), 3, 2)])
