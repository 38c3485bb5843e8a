"""Test the CLI against a small synthetic dataset."""

from pathlib import Path

import pytest

from salestrata.cli import main
from salestrata.datasets import ORDERS
from salestrata.queries.catalogue import discover_jobs
from salestrata.sources.folders import Folder
from tests.comparing import assert_same_rows
from tests.shop import (
    CORRECTION,
    inject_publish_failure,
    deliver,
    write_sample_delivery,
)


@pytest.fixture
def command(warehouse):
    return lambda *args: main([*args, "--warehouse", warehouse.root.path])


def test_generate_then_run(command, warehouse, landing):
    size_args = ["--orders", "500", "--customers", "40", "--products", "5"]
    assert main(["generate", "--landing", landing.path, *size_args]) == 0
    assert (
        command(
            "run", "--landing", landing.path, "--infer-schema", "--retry-delay", "0"
        )
        == 0
    )
    assert command("suite") == 0

    totals = (
        warehouse.mart("dim_customers")
        .read()
        .selectExpr("count(*)", "sum(total_orders)")
    )
    assert_same_rows(totals, [(40, 500)])


def test_each_stage_runs_as_separate_command(command, warehouse, landing, capsys):
    assert command("bronze", "--landing", write_sample_delivery(landing).path) == 0
    assert command("compact") == 0
    assert command("silver", "--with-products") == 0
    assert command("rollback", "--max-null-pct", "50") == 0
    assert command("gold") == 0
    assert command("backfill", "--first", "2026-02-01", "--last", "2026-02-02") == 0
    assert command("marts") == 0
    assert command("erase", "--inactive-since", "2026-01-01") == 0
    assert command("show", "marts.fct_daily_sales") == 0

    assert "219.99" in capsys.readouterr().out
    assert warehouse.silver("products").read().count() == 2


def test_watched_and_json_files_are_merged_once(command, warehouse, landing):
    first_landing = write_sample_delivery(landing / "first")
    later_landing = landing / "later"
    deliver(later_landing, ORDERS, CORRECTION, day=5)
    Path(later_landing.path, "orders_json").mkdir()
    app_order = '{"order_id": 9, "customer_id": 12, "quantity": 1, "unit_price": 5}'
    Path(later_landing.path, "orders_json", "app.jsonl").write_text(
        f"{app_order}\nnot json\n"
    )
    ltv_table = warehouse.gold("customer_ltv")

    assert command("bronze", "--landing", first_landing.path) == command("refresh") == 0
    assert command("watch", "--landing", later_landing.path) == 0
    assert command("bronze-json", "--landing", later_landing.path) == 0
    assert command("refresh") == 0
    folders_after_refresh = ltv_table.contents().folders
    assert command("refresh") == 0

    assert ltv_table.contents().folders == folders_after_refresh
    assert sorted(row.lifetime_value for row in ltv_table.read().collect()) == [
        5,
        19.99,
        500,
    ]


def test_exhausted_retries_exit_with_code_2(command, landing, monkeypatch):
    inject_publish_failure(monkeypatch, "bronze.orders", times=3)
    assert (
        command(
            "run",
            "--landing",
            write_sample_delivery(landing).path,
            "--retry-delay",
            "0",
        )
        == 2
    )


def test_jobs_use_date_and_time_arguments(spark, command, warehouse, landing):
    def run_query(job, *date_args):
        output = Folder.scratch(spark) / "result"
        main(
            [
                "query",
                job,
                "--data",
                warehouse.root.path,
                "--output",
                output.path,
                *date_args,
            ]
        )
        return spark.read.parquet(output.path)

    command("bronze", "--landing", write_sample_delivery(landing).path)

    ingested_at_filter = "column_name = '_ingested_at'"
    freshness = run_query("dq_freshness", "--now", "2026-02-04T08:00").filter(
        ingested_at_filter
    )
    assert_same_rows(freshness.select("age_hours", "passed"), [(6.0, True)] * 3)
    reports = run_query("period_to_date_sales", "--report-date", "2026-02-02")
    reports = reports.filter("period = 'month'")
    assert_same_rows(
        reports.select("date_source", "total_orders"), [("given", 2), ("latest", 3)]
    )
    with pytest.raises(SystemExit, match="--then"):
        run_query("state_as_of")


def test_gate_failure_exits_with_code_1_and_is_recorded(command, landing, capsys):
    write_sample_delivery(landing, ["1,,100,1,10,2026-02-01"])
    assert command("run", "--landing", landing.path, "--retry-delay", "0") == 1
    assert command("verdicts") == 0
    assert "false" in capsys.readouterr().out


def test_jobs_read_from_landing_folder_or_warehouse(
    spark, command, warehouse, landing, capsys
):
    command("bronze", "--landing", write_sample_delivery(landing).path)
    output = (landing / "result").path

    assert main(["jobs"]) == 0
    assert "orphan_orders" in capsys.readouterr().out
    assert main(["query", "unreadable_values", "--data", landing.path]) == 0
    assert "|    4.csv|      5|   order_id|        x|" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "orphan_orders",
                "--data",
                warehouse.root.path,
                "--output",
                output,
            ]
        )
        == 0
    )
    assert [row.order_id for row in spark.read.parquet(output).collect()] == [3]


def test_readme_lists_all_builtin_jobs():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
