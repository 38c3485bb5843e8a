"""Test reading, archiving and generating landing files. All file contents are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest

from salestrata.datasets import CUSTOMERS, DATASETS, ORDERS
from salestrata.functions.clock import timestamp_literal
from salestrata.plans import bronze, screening, silver
from salestrata.sources.archive import (
    ARCHIVE_SCHEMA,
    archive_files,
    unpack_csv,
    unpack_lines,
)
from salestrata.sources.deliveries import read_csv, read_json_lines
from salestrata.sources.histories import read_bronze_history
from salestrata.sources.samples import SampleDataGenerator
from salestrata.sources.schemas import SchemaMismatchError
from tests.awkward import JSON_LINES, NAN, make_archive_rows
from tests.comparing import assert_same_rows
from tests.shop import deliver

ARRIVAL_TIME = datetime(2026, 2, 4, 2)


def test_read_csv_adds_source_file_and_ingestion_time(landing):
    lines = ['1," A ""B"", C ",NULL,,x,surplus\r', "", "2"]
    deliver(landing, CUSTOMERS, lines, name="week 1+2 100%.csv", header="any,names")
    metadata = ARRIVAL_TIME, "week 1+2 100%.csv"

    assert_same_rows(
        read_csv(landing, CUSTOMERS),
        [
            ("1", ' A "B", C ', "NULL", None, "x", *metadata),
            ("2", None, None, None, None, *metadata),
        ],
    )
    overridden_df = read_csv(
        landing, CUSTOMERS, loaded_at=timestamp_literal(datetime(2030, 1, 1))
    )
    assert {row._ingested_at for row in overridden_df.collect()} == {
        datetime(2030, 1, 1)
    }


def test_inferred_columns_resolve_by_name_and_extra_columns_reach_silver(
    warehouse, landing
):
    header = "coupon,order_ts,unit_price,quantity,product_id,customer_id,order_id"
    record = "FREE,2026-03-08 02:30:00,5,3,2,1,7"
    deliver(landing, ORDERS, [record], name="orders.csv", header=header)

    bronze_table = bronze.ingest_csv(warehouse, ORDERS, landing, infer_schema=True)
    silver.run(warehouse, datasets=[ORDERS])

    assert dict(bronze_table.read().dtypes)["order_id"] == "int"
    silver_df = (
        warehouse.silver("orders")
        .read()
        .select("order_id", "order_ts", "revenue", "coupon")
    )
    assert_same_rows(silver_df, [(7, datetime(2026, 3, 8, 2, 30), 15.0, "FREE")])

    deliver(landing, ORDERS, [f"{record}000000000"], name="orders.csv", header=header)
    with pytest.raises(SchemaMismatchError, match="retyped order_id"):
        bronze.ingest_csv(warehouse, ORDERS, landing, infer_schema=True)


def test_read_json_lines_nulls_invalid_values_and_preserves_corrupt_lines(
    spark, landing
):
    archive_df = spark.createDataFrame(
        make_archive_rows({"app.jsonl": JSON_LINES}), ARCHIVE_SCHEMA
    )
    unpack_lines(archive_df, landing)
    parsed_rows = [
        (2**53 + 1, None, None, 2, 100.0, datetime(2026, 7, 3), None),
        (7, None, None, None, NAN, None, None),
        (3300000009, *[None] * 6),
        [None] * 7,
        (1, None, None, None, None, datetime(2026, 7, 2, 18, 25), None),
        [None] * 7,
    ]
    corrupt_rows = [
        (*[None] * 6, line)
        for line in JSON_LINES[len(parsed_rows) :]
        if line.strip(" ")
    ]
    df = read_json_lines(landing, ORDERS).select(*ORDERS.columns, "corrupt_line")
    assert_same_rows(df, parsed_rows + corrupt_rows)


def test_line_numbers_are_consecutive_across_file_splits(landing, configure):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    variable_length_lines = [
        f"{n},{'x' * (n % 9)}" if n % 50 else "" for n in range(3000)
    ]
    files = {"long.csv": variable_length_lines, "short.csv": []}
    for name, lines in files.items():
        deliver(landing, ORDERS, lines, name=name, header="h")

    expected = [
        (name, line_number, ARRIVAL_TIME, line)
        for name, lines in files.items()
        for line_number, line in enumerate(["h", *lines], 1)
    ]
    assert_same_rows(archive_files(landing), expected)


@pytest.mark.parametrize("lines_per_part, part_count", [(20, 5), (None, 1)])
def test_unpack_csv_preserves_line_order_and_header(
    spark, landing, lines_per_part, part_count
):
    records = [str(n) for n in range(95)]
    reversed_rows = make_archive_rows({"long.csv": ["Own,Header", *records]})[::-1]
    archive_df = spark.createDataFrame(reversed_rows, ARCHIVE_SCHEMA).repartition(4)

    unpack_csv(archive_df, ORDERS, landing, lines_per_part)

    parts = [
        path.read_text().splitlines()
        for path in sorted(Path(landing.path).rglob("*.txt"))
    ]
    assert [part[0] for part in parts] == ["Own,Header"] * part_count
    assert [line for part in parts for line in part[1:]] == records
    df = read_csv(landing, ORDERS).select("order_id", "_source_file")
    assert_same_rows(df, [(record, "long.csv") for record in records])


def test_samples_do_not_depend_on_partitioning(spark, configure):
    generator = SampleDataGenerator(orders=500, now=ARRIVAL_TIME)
    rows = generator.order_rows(spark).collect()
    configure("spark.sql.leafNodeDefaultParallelism", 3)
    assert_same_rows(generator.order_rows(spark), rows)
    assert (
        SampleDataGenerator(orders=500, seed=1, now=ARRIVAL_TIME)
        .order_rows(spark)
        .collect()
        != rows
    )


def test_samples_round_trip_and_pass_all_quality_checks(spark, warehouse, landing):
    generator = SampleDataGenerator(orders=2000, customers=100, products=20)
    generator.deliver(landing)
    bronze.run(warehouse, landing)

    histories = {
        dataset: read_bronze_history(warehouse, dataset) for dataset in DATASETS
    }
    check_results = screening.validate_and_promote(warehouse, histories)

    assert [result.passed for result in check_results] == [True] * 20
    for dataset, generate in zip(
        DATASETS,
        (generator.order_rows, generator.customer_rows, generator.product_rows),
    ):
        assert_same_rows(
            warehouse.silver(dataset.name).read().select(dataset.columns),
            generate(spark),
        )
