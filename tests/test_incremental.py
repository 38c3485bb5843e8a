"""Test that incremental batch and streaming loads match a full rebuild, even after failures."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, day, expr, lit, struct

from salestrata.datasets import CUSTOMERS, ORDERS, PRODUCTS
from salestrata.operators.edits import delete_where, staged_merge
from salestrata.plans import gold, incremental, repairs, silver
from salestrata.queries import layers_sql, streams_sql
from salestrata.queries.common import history
from salestrata.sources.deliveries import stream_csv
from salestrata.sources.warehouse import Warehouse
from salestrata.streaming import jobs
from salestrata.streaming.replay import write_to_landing
from salestrata.streaming.runner import read_history_stream
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.plans import executed_plans
from tests.shop import (
    inject_publish_failure,
    customer_rows,
    deliver,
    make_order_row,
    order_rows,
)

GOLD_TABLES = (gold.DAILY_SALES, gold.CUSTOMER_LTV)


def seed_warehouse(spark, warehouse):
    undated_order = make_order_row(3, 11, sold=None)
    orders = order_rows(
        spark,
        make_order_row(1, sold=(1, 5)),
        make_order_row(2, sold=(2, 9)),
        undated_order,
    )
    incremental.apply_batch(
        warehouse, orders, customer_rows(spark, 10, 11, 12), create=GOLD_TABLES
    )


def make_order_updates(spark):
    """Build a batch with a new date and customer for order 2, a date for 3 and a stale order 1."""
    return order_rows(
        spark,
        make_order_row(2, 12, sold=(4, 1), loaded=(4, 2)),
        make_order_row(3, 11, sold=(4, 1), loaded=(4, 2)),
        make_order_row(1, 12, price=999.0, sold=(1, 6), loaded=(1, 7)),
    )


def assert_order_updates_applied(warehouse):
    daily_sales = warehouse.gold(gold.DAILY_SALES).read()
    customer_ltv = warehouse.gold(gold.CUSTOMER_LTV).read()
    january = date(2026, 1, 5)
    april = date(2026, 4, 1)
    assert_same_rows(
        daily_sales, [(january, 1, 10.0, 10.0, 1), (april, 2, 20.0, 10.0, 2)]
    )
    assert_same_rows(
        customer_ltv.select("customer_id", "lifetime_value", "last_order_date"),
        [(10, 10.0, january), (11, 10.0, april), (12, 10.0, april)],
    )


def test_updated_order_is_removed_from_previous_date_and_customer(spark, warehouse):
    seed_warehouse(spark, warehouse)
    for _ in range(2):
        incremental.apply_batch(warehouse, make_order_updates(spark))
        assert_order_updates_applied(warehouse)


@pytest.mark.parametrize(
    "table", ["gold.daily_sales", "gold.customer_ltv", "silver.orders"]
)
def test_batch_can_be_retried_after_publish_failure(
    spark, warehouse, monkeypatch, table
):
    seed_warehouse(spark, warehouse)
    inject_publish_failure(monkeypatch, table)
    with pytest.raises(OSError):
        incremental.apply_batch(warehouse, make_order_updates(spark))

    incremental.apply_batch(warehouse, make_order_updates(spark))

    assert_order_updates_applied(warehouse)


def test_manual_silver_delete_propagates_to_gold(spark, warehouse):
    seed_warehouse(spark, warehouse)
    delete_where(warehouse.silver(ORDERS.name), col("order_id") < 3)

    incremental.apply_batch(
        warehouse, order_rows(spark, make_order_row(4, 12, sold=(6, 6)))
    )

    for name in GOLD_TABLES:
        assert warehouse.gold(name).read().agg(F.sum("total_orders")).first()[0] == 2


@pytest.mark.parametrize("after_full_rebuild", [False, True])
def test_unaffected_gold_rows_are_not_recomputed(spark, warehouse, after_full_rebuild):
    seed_warehouse(spark, warehouse)
    if after_full_rebuild:
        gold.run(warehouse)
    tables = [warehouse.gold(name) for name in GOLD_TABLES]
    for table in tables:
        sentinel_df = table.read().withColumn("total_orders", lit(-1).cast("long"))
        table.replace(sentinel_df, derived_from=table.contents().derived_from)

    incremental.apply_batch(
        warehouse, order_rows(spark, make_order_row(4, 12, sold=(1, 6)))
    )

    for table in tables:
        assert table.read().filter("total_orders != -1").count() == 1


def get_shuffle_write_counts(spark):
    """Return the shuffle records written so far by each stage of the "measured" job group."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("measured"))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return {
        n: context.statusStore().lastStageAttempt(n).shuffleWriteRecords()
        for n in stages
    }


def test_batch_shuffle_volume_does_not_scale_with_history_size(spark, configure):
    def make_orders(start, stop, ingested_at):
        order_ts = expr(
            "timestamp_ntz'2026-01-01' + make_dt_interval(floor(id / 2000))"
        )
        values = [col("id"), expr("id div 7"), *map(lit, (100, 1, 10.0)), order_ts]
        row = struct(*values, lit(ingested_at), lit("f")).cast(
            f"struct<{ORDERS.history_schema}>"
        )
        return spark.range(start, stop).select(row.alias("row")).select("row.*")

    def measure_shuffle_records(history_size):
        warehouse = Warehouse.scratch(spark)
        customers = customer_rows(spark, *range(history_size // 7))
        incremental.apply_batch(
            warehouse,
            make_orders(0, history_size, "2026-02-01"),
            customers,
            GOLD_TABLES,
            5,
        )
        baseline = get_shuffle_write_counts(spark)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", "measured")
        incremental.apply_batch(
            warehouse, make_orders(-300, 300, "2026-02-02"), max_null_pct=5
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        silver_dfs = [
            warehouse.silver(dataset.name).read() for dataset in (CUSTOMERS, ORDERS)
        ]
        assert_same_rows(
            warehouse.gold(gold.CUSTOMER_LTV).read(), gold.customer_ltv(*silver_dfs)
        )
        return sum(
            count
            for stage, count in get_shuffle_write_counts(spark).items()
            if stage not in baseline
        )

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    small_count = measure_shuffle_records(2_000)
    large_count = measure_shuffle_records(20_000)
    assert 0 < large_count < 1.2 * small_count


def test_large_merge_builds_key_filter_once(spark, warehouse, monkeypatch):
    def make_batch(start, stop, ingested_at):
        return spark.range(start, stop).withColumn("_ingested_at", lit(ingested_at))

    monkeypatch.setattr("salestrata.operators.frames._MAX_BROADCAST_ROWS", 1000)
    table = warehouse.silver("numbers")
    table.replace(make_batch(0, 30_000, 1))
    with executed_plans(spark) as plans, staged_merge(
        table, make_batch(100, 70_000, 2), "id"
    ) as merge:
        assert merge.removed.count() == 29_900
        assert merge.rewritten().filter(merge.near_batch).count() == 69_900
        table.publish(merge.after)

    assert_same_rows(
        table.read().groupBy("_ingested_at").count(), [(1, 100), (2, 69_900)]
    )
    assert sum("bit_or" in plan for plan in plans) == 1
    assert not any("Broadcast" in plan for plan in plans)


def test_backfill_removes_empty_days_only_within_date_range(spark, warehouse):
    seed_warehouse(spark, warehouse)
    bronze_df = order_rows(
        spark, make_order_row(2, sold=(2, 28)), make_order_row(9, sold=(3, 1))
    )
    orders = silver.current(bronze_df, ORDERS)

    incremental.backfill_daily_sales(
        warehouse, orders, date(2026, 2, 1), date(2026, 2, 28)
    )

    order_dates = [
        row.order_date for row in warehouse.gold(gold.DAILY_SALES).read().collect()
    ]
    assert order_dates == [None, date(2026, 1, 5), date(2026, 2, 28)]


def test_rollback_records_reason_and_restores_previous_version(spark, warehouse):
    bronze_df = order_rows(
        spark,
        make_order_row(1),
        make_order_row(1, None, loaded=(3, 2)),
        make_order_row(2, loaded=(3, 2)),
    )

    restored_df = repairs.roll_back_bad_loads(warehouse, bronze_df).read()

    assert_same_rows(restored_df.select("order_id", "customer_id"), [(1, 10)])
    rejected_df = warehouse.audit(repairs.REJECTED_LOADS).read()
    assert_same_rows(
        rejected_df.select(day("_ingested_at"), "too_often_null"), [(2, "customer_id")]
    )


def test_bronze_can_be_compacted_in_place(spark, warehouse):
    table = warehouse.bronze(ORDERS.name)
    table.append(
        order_rows(
            spark,
            make_order_row(1),
            make_order_row(1),
            make_order_row(1, loaded=(3, 2)),
        )
    )
    pre_compaction_df = table.read()

    repairs.compact_history(warehouse, ORDERS, table.read())

    assert_same_rows(table.read(), [make_order_row(1)])
    assert pre_compaction_df.count() == 3


def test_streams_handle_out_of_order_batches_and_recover_from_failures(
    spark, warehouse, landing, awkward_extract, monkeypatch
):
    def catch_up():
        streams = (
            read_history_stream(landing / d.name, d, maxFilesPerTrigger="1")
            for d in datasets
        )
        jobs.follow_orders_and_customers(
            warehouse, *streams, gold=GOLD_TABLES
        ).catch_up()

    datasets = (ORDERS, CUSTOMERS)
    orders, customers = (
        history(spark, awkward_extract, dataset) for dataset in datasets
    )
    in_first_load = F.hash(*orders.columns) > 0
    write_to_landing(orders.filter(in_first_load), landing / ORDERS.name)
    write_to_landing(customers.limit(0), landing / CUSTOMERS.name)
    catch_up()
    write_to_landing(
        orders.filter(~in_first_load).repartition(2), landing / ORDERS.name
    )
    write_to_landing(customers.repartition(3), landing / CUSTOMERS.name)
    for table in ("silver.orders", "gold.customer_ltv"):
        inject_publish_failure(monkeypatch, table)
        with pytest.raises(StreamingQueryException):
            catch_up()

    catch_up()

    for name, reference_sql in {
        "silver.orders": layers_sql.CURRENT_ORDERS,
        "silver.customers": layers_sql.CURRENT_CUSTOMERS,
        "gold.daily_sales": layers_sql.DAILY_SALES,
        "gold.customer_ltv": layers_sql.CUSTOMER_LTV,
    }.items():
        assert_matches_sql(warehouse.table(name).read(), awkward_extract, reference_sql)


def test_replayed_batch_is_not_double_counted(
    spark, warehouse, landing, awkward_extract, monkeypatch
):
    write_to_landing(history(spark, awkward_extract, ORDERS).repartition(3), landing)
    orders = read_history_stream(landing, ORDERS, maxFilesPerTrigger="1")
    job = jobs.quality_monitor(
        warehouse, orders, history(spark, awkward_extract, PRODUCTS)
    )
    table = warehouse.audit(jobs.SCORECARD)
    inject_publish_failure(monkeypatch, table.name, after=True)
    with pytest.raises(StreamingQueryException):
        job.catch_up()

    job.catch_up()

    assert_matches_sql(table.read(), awkward_extract, streams_sql.LOAD_SCORECARD)


def test_bronze_ingests_each_landing_file_exactly_once(warehouse, landing, monkeypatch):
    def catch_up():
        jobs.build_bronze_ingest_job(
            warehouse, ORDERS, stream_csv(landing / ORDERS.name, ORDERS)
        ).catch_up()

    deliver(landing, ORDERS, ["1", "1"], day=4)
    inject_publish_failure(monkeypatch, "bronze.orders", after=True)
    with pytest.raises(StreamingQueryException):
        catch_up()
    deliver(landing, ORDERS, ["2"], day=25)
    catch_up()
    deliver(landing, ORDERS, ["3"], day=1)
    catch_up()

    bronze_df = warehouse.bronze(ORDERS.name).read().select("order_id", "_source_file")
    assert_same_rows(
        bronze_df, [("1", "4.csv"), ("1", "4.csv"), ("2", "25.csv"), ("3", "1.csv")]
    )
