"""Test table storage: versioning, schema enforcement, DML operations and atomicity on failure."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, expr, lit, raise_error

from salestrata.operators.edits import delete_where, merge_newest, update_where, upsert
from salestrata.sources.folders import Folder, materialized
from salestrata.sources.schemas import SchemaMismatchError
from salestrata.sources.tables import IdempotencyKey, Table, split_and_overwrite
from tests.comparing import assert_same_rows

SCHEMA = "id long, shelf int, value long, _ingested_at long"
INITIAL_ROWS = [
    (1, 1, 1, 5),
    (2, -2, 2, 5),
    (3, None, None, 5),
    (None, 1, 4, 5),
    (6, 0, 6, 5),
]


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(params=[None, "shelf"], ids=["flat", "partitioned"])
def table(request, spark, tmp_path, frame):
    table = Table(Folder(spark, tmp_path), "shelves", partition_by=request.param)
    table.replace(frame(*INITIAL_ROWS))
    return table


def test_missing_table_reads_as_empty_or_raises(warehouse):
    table = warehouse.silver("nothing")
    assert not table.exists() and table.read_or_empty(SCHEMA).collect() == []
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_keeps_existing_files_and_allows_duplicates(table, frame):
    folders_before = table.contents().folders
    table.append(frame(INITIAL_ROWS[0]).select("value", "id", "_ingested_at", "shelf"))
    assert set(folders_before) < set(table.contents().folders)
    assert_same_rows(table.read(), [*INITIAL_ROWS, INITIAL_ROWS[0]])
    assert_same_rows(
        table.contents().appended_after(folders_before[-1]).read(), [INITIAL_ROWS[0]]
    )


def test_retried_write_is_deduplicated_by_idempotency_key(table, frame):
    for key_parts in (("a", "1"), ("b", "1"), ("a", "1"), ("a", "2")):
        table.append(frame(INITIAL_ROWS[0]), IdempotencyKey(*key_parts))
    assert table.read().count() == len(INITIAL_ROWS) + 3


def test_append_rejects_schema_mismatch(table, frame):
    mismatched_df = (
        frame(*INITIAL_ROWS)
        .drop("shelf")
        .withColumns({"value": lit("x"), "coupon": lit(1)})
    )
    with pytest.raises(
        SchemaMismatchError, match="missing shelf; extra coupon; retyped value"
    ):
        table.append(mismatched_df)
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_append_with_schema_evolution_does_not_rewrite_files(table, frame):
    folders_before = table.contents().folders
    table.append(
        frame(INITIAL_ROWS[0]).drop("value").withColumn("coupon", lit("x")), widen=True
    )
    assert table.contents().folders[: len(folders_before)] == folders_before
    assert_same_rows(
        table.read(), [*((*row, None) for row in INITIAL_ROWS), (1, 1, None, 5, "x")]
    )


def test_table_can_be_overwritten_from_its_own_data(table):
    table.replace(table.read().filter("id = 1"))
    assert_same_rows(table.read(), INITIAL_ROWS[:1])


def test_filter_on_partition_column_prunes_partitions(spark, tmp_path, frame, capsys):
    table = Table(Folder(spark, tmp_path), "shelves", partition_by="shelf")
    table.replace(frame(*INITIAL_ROWS))
    upsert(table, frame((1, 3, 7, 6)), "id")
    table.read().filter("shelf > 0").explain()
    assert re.search(r"PartitionFilters: \[.*shelf", capsys.readouterr().out)
    with pytest.raises(TypeError, match="folder names"):
        table.replace(frame(*INITIAL_ROWS).withColumn("shelf", lit("")))


@pytest.mark.parametrize("limit", [0, 3])
def test_split_and_overwrite_routes_rows_by_predicate(warehouse, frame, limit):
    matched_table = warehouse.silver("low")
    unmatched_table = warehouse.silver("others")
    split_and_overwrite(
        frame(*INITIAL_ROWS),
        col("value") < limit,
        matched_table,
        unmatched_table,
        "_ingested_at",
    )
    matched_rows = [
        row for row in INITIAL_ROWS if row[2] is not None and row[2] < limit
    ]
    assert_same_rows(matched_table.read(), [row[:3] for row in matched_rows])
    assert_same_rows(
        unmatched_table.read(), [row for row in INITIAL_ROWS if row not in matched_rows]
    )


def test_deleting_all_rows_preserves_schema(table, frame):
    delete_where(table, lit(True))
    assert table.read().collect() == [] and table.read().dtypes == frame().dtypes


def test_second_concurrent_writer_fails_to_publish(table, frame):
    first_write = table.stage(frame(INITIAL_ROWS[0]))
    second_write = table.stage(frame(INITIAL_ROWS[1]))
    table.publish(first_write)
    with pytest.raises(FileExistsError):
        table.publish(second_write)
    assert_same_rows(table.read(), INITIAL_ROWS[:1])


@pytest.mark.parametrize(
    "merge, first", [(upsert, (1, 3, None, 4)), (merge_newest, INITIAL_ROWS[0])]
)
def test_merges_move_rows_across_partitions_and_are_idempotent(
    table, frame, merge, first
):
    latest_rows = [(3, 1, 3, 6), (5, None, 5, 7)]
    batch = frame((1, 3, None, 4), *latest_rows, (5, 9, 9, 6), (None, 1, 0, 9))
    for _ in range(2):
        merge(table, batch, "id")
        assert_same_rows(
            table.read(), [first, INITIAL_ROWS[1], *INITIAL_ROWS[3:], *latest_rows]
        )


def test_update_uses_original_values_and_skips_null_conditions(table):
    update_where(
        table, col("value") == 2, {"id": col("value") * 10, "value": col("id") + 1}
    )
    assert_same_rows(table.read(), [INITIAL_ROWS[0], (20, -2, 3, 5), *INITIAL_ROWS[2:]])


def test_delete_keeps_rows_whose_condition_is_null(table):
    for _ in range(2):
        delete_where(table, col("value") > 1)
    assert_same_rows(table.read(), [INITIAL_ROWS[0], INITIAL_ROWS[2]])


def test_dml_rewrites_only_affected_partitions(spark, tmp_path, frame):
    table = Table(Folder(spark, tmp_path), "shelves", partition_by="shelf")
    table.replace(frame(*INITIAL_ROWS))
    initial_snapshot = table.contents()
    upsert(table, frame((1, 1, 7, 6)), "id")
    update_where(table, col("id") == 1, {"value": lit(8)})
    delete_where(table, col("value") == 4)
    replaced_paths = set(initial_snapshot.paths()) - set(table.contents().paths())
    assert replaced_paths == set(initial_snapshot.paths({"1"}))


def test_failed_write_leaves_table_unchanged(table, frame):
    failing_expr = raise_error("made-up failure").cast("long")
    operations = (
        lambda: upsert(
            table, frame(INITIAL_ROWS[0]).withColumn("value", failing_expr), "id"
        ),
        lambda: update_where(table, lit(True), {"value": failing_expr}),
        lambda: delete_where(table, failing_expr > 0),
        lambda: table.replace(table.read().withColumn("value", failing_expr)),
    )
    for operation in operations:
        with pytest.raises(Exception, match="made-up failure"):
            operation()
        assert_same_rows(table.read(), INITIAL_ROWS)


@pytest.mark.parametrize("width", [8, 1000])
def test_orders_get_one_file_per_day_regardless_of_shuffle_partitions(
    spark, warehouse, configure, width
):
    configure("spark.sql.shuffle.partitions", width)
    order_date = expr("date'2026-01-01' + int(id % 3)").alias("order_date")
    warehouse.silver("orders").replace(
        spark.range(0, 3000, 1, 30).select("id", order_date)
    )
    partition_dirs = sorted(
        path.parent.name for path in Path(warehouse.root.path).rglob("*.parquet")
    )
    assert partition_dirs == [f"order_date=2026-01-0{n}" for n in (1, 2, 3)]


def test_scratch_folders_are_created_under_checkpoint_dir(spark, tmp_path):
    fake_session = SimpleNamespace(
        **vars(spark) | {"conf": {"spark.checkpoint.dir": str(tmp_path)}}
    )
    fake_session.sparkContext = spark.sparkContext
    first = Folder.scratch(fake_session)
    second = Folder.scratch(fake_session)
    assert first.path != second.path and Path(first.path).parent == tmp_path


def test_discard_deletes_only_owned_folders(spark, tmp_path):
    external_folder = Folder(spark, tmp_path)
    owned_folder = external_folder.claim("own-")
    owned_folder.create_text("note", "")
    assert (external_folder.discard(), owned_folder.discard()) == (False, True)
    assert tmp_path.exists() and not any(tmp_path.iterdir())


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Folder.scratch(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_materialized_files_are_deleted_on_context_exit(spark):
    with materialized(spark.range(3)) as df:
        files = [Path(urlparse(uri).path) for uri in df.inputFiles()]
        assert df.count() == 3 and all(path.exists() for path in files)
    assert files and not any(path.exists() for path in files)
