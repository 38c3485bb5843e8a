"""Test each data quality check on passing and failing input, and the gate that enforces them."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.types import StructType

from salestrata.operators import skew
from salestrata.quality import checks, failures
from salestrata.quality.gate import GateFailure, promote, read_check_history
from tests.awkward import NAN
from tests.comparing import assert_same_rows

NOW = datetime(2026, 7, 1, 2)


@pytest.fixture
def column(spark):
    return lambda values, dtype="double": spark.createDataFrame(
        [(v,) for v in values], f"x {dtype}"
    )


def collect_check_results(df, *rules):
    report = checks.evaluate(df, rules).orderBy("check_no")
    return [tuple(row) for row in report.select("observed", "passed").collect()]


def test_check_results_on_empty_table(column):
    empty_df = column([])
    failing = [
        checks.not_empty(),
        checks.null_rate("x", 100),
        checks.reconciles_with(empty_df, 20),
    ]
    passing = [
        checks.not_null("x"),
        checks.unique("x"),
        checks.in_range("x", (1, 5)),
        checks.positive("x"),
        checks.accepted_values("x", [1]),
        checks.has_parent("x", empty_df),
        failures.no_duplicate_values("x"),
        failures.no_unaccepted_values("x", [1]),
    ]
    assert collect_check_results(empty_df, *failing) == [
        (0, False),
        (None, False),
        (None, False),
    ]
    assert collect_check_results(empty_df, *passing) == [(0, True)] * len(passing)


def test_null_rate_thresholds_are_inclusive_and_exact(column):
    df = column([None] * 7 + [NAN] * 93)
    rules = [checks.null_rate("x", threshold) for threshold in (7, 6.99, 0)]
    assert collect_check_results(df, *rules) == [(7, True), (7, False), (7, False)]


def test_uniqueness_checks_count_duplicate_rows_or_values(column):
    df = column([1.0, 1.0, 1.0, None, None]).selectExpr("x", "x AS y")
    rules = (
        checks.unique("x"),
        checks.unique("x", "y"),
        failures.no_duplicate_values("x"),
    )
    assert collect_check_results(df, *rules) == [(3, False), (3, False), (1, False)]
    assert collect_check_results(df.distinct(), *rules) == [(0, True)] * 3


def test_nan_is_out_of_range_but_positive_and_not_null(column):
    df = column([1.0, 5.0, 0.0, 6.0, None, NAN])
    rules = checks.in_range("x", (1, 5)), checks.positive("x"), checks.not_null("x")
    assert collect_check_results(df, *rules) == [(3, False), (1, False), (1, False)]


def test_accepted_values_checks_count_invalid_rows_or_values(column):
    df = column(["North", "north", "north", None], "string")
    rules = checks.accepted_values("x", ["North"]), failures.no_unaccepted_values(
        "x", ["North"]
    )
    assert collect_check_results(df, *rules) == [(2, False), (1, False)]
    assert collect_check_results(df, checks.accepted_values("x", [])) == [(3, False)]
    with pytest.raises(ValueError):
        checks.accepted_values("x", ["North", None])


def test_null_foreign_key_is_orphan_even_with_null_parent_key(column):
    parent_df = column([1.0, 1.0, None]).toDF("id")
    rule = checks.has_parent("x", parent_df, "id")
    assert collect_check_results(column([1.0, 2.0, 2.0, None]), rule) == [(3, False)]
    assert collect_check_results(column([1.0, 1.0]), rule) == [(0, True)]


@pytest.mark.parametrize(
    "rows, expected", [(80, (20, True)), (120, (20, True)), (79, (21, False))]
)
def test_reconciliation_tolerance_is_symmetric(spark, rows, expected):
    assert collect_check_results(
        spark.range(rows), checks.reconciles_with(spark.range(100), 20)
    ) == [expected]


@pytest.mark.parametrize(
    "kind, newest, expected",
    [
        ("timestamp_ntz", datetime(2026, 6, 30, 2), (24, True)),
        ("timestamp_ntz", datetime(2026, 6, 30, 1, 59, 59), (86401 / 3600, False)),
        ("timestamp_ntz", datetime(2026, 7, 1, 3), (-1, True)),
        ("timestamp_ntz", None, (None, False)),
        ("timestamp", datetime(2026, 7, 1, tzinfo=timezone.utc), (2, True)),
        ("date", date(2026, 6, 30), (26, False)),
        ("string", "2026-06-29T04:00:00+02:00", (48, False)),
    ],
)
def test_freshness(column, kind, newest, expected):
    assert collect_check_results(
        column([None, newest], kind), checks.is_fresh("x", 24, NOW)
    ) == [expected]


def test_schema_checks_detect_name_and_type_mismatches(column):
    rules = (
        checks.has_columns(["x"]),
        checks.has_columns(["X", "y"]),
        checks.has_schema(StructType.fromDDL("x double")),
        checks.has_schema(StructType.fromDDL("x int")),
    )
    assert collect_check_results(column([1.0]), *rules) == [
        (0, True),
        (2, False),
        (0, True),
        (1, False),
    ]


def test_single_table_checks_share_one_scan(column, capsys):
    rules = [
        checks.not_empty(),
        checks.null_rate("x"),
        checks.unique("x"),
        checks.positive("x"),
    ]
    checks.evaluate(column([1.0]), rules).explain()
    assert capsys.readouterr().out.count("Scan") == 1


@pytest.mark.parametrize("nulls", [2, 5000])
def test_separate_distinct_counts_scale_partitions_with_input(
    spark, capsys, monkeypatch, nulls
):
    monkeypatch.setattr(skew, "_KEYS_PER_TASK", (nulls + 998) / 19.5)
    rows = (
        [(n // 4, n % 2) for n in range(996)]
        + [(None, 1)] * nulls
        + [(None, None), (1, None)]
    )
    rules = [checks.unique("x", apart=True), checks.unique("x", "rows", apart=True)]
    report = checks.evaluate(spark.createDataFrame(rows, "x long, rows long"), rules)

    report.explain()
    plan = capsys.readouterr().out
    assert "Expand" not in plan and plan.count(", 20), REPARTITION_BY_NUM") == 2
    metrics = report.select("column_name", "total_rows", "distinct_keys")
    assert_same_rows(metrics, [("x", len(rows), 250), ("x,rows", len(rows), 501)])


def test_gate_reports_all_failures_and_leaves_table_unchanged(warehouse, column):
    table = warehouse.silver("numbers")
    rules = [checks.positive("x"), checks.not_empty(), checks.unique("x")]
    assert read_check_history(warehouse).collect() == []
    promote(column([1.0]), table, rules)

    with pytest.raises(
        GateFailure, match=r"silver.numbers: positive\(x\).*unique\(x\)"
    ) as excinfo:
        promote(column([-1.0, -1.0]), table, rules)

    assert [result.status for result in excinfo.value.verdicts] == [
        "fail",
        "pass",
        "fail",
    ]
    assert_same_rows(table.read(), [(1.0,)])
    assert len((table.home / "data").names()) == 1
    assert_same_rows(
        read_check_history(warehouse).groupBy("passed").count(), [(True, 4), (False, 2)]
    )
