"""Command-line interface. Exits with 1 if a quality gate or test fails, or 2 if retries run out."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame

from salestrata.datasets import CUSTOMERS, DATASETS, MAX_NULL_PCT, ORDERS
from salestrata.functions.clock import timestamp_literal, utc_now
from salestrata.plans import (
    bronze,
    gold,
    incremental,
    marts,
    privacy,
    repairs,
    screening,
    silver,
)
from salestrata.plans.nightly import NightlyRun, RetriesExhausted
from salestrata.quality.gate import GateFailure, raise_on_failure, read_check_history
from salestrata.queries.catalogue import discover_jobs
from salestrata.session import build_session
from salestrata.sources.deliveries import stream_csv
from salestrata.sources.folders import Folder
from salestrata.sources.histories import read_bronze_history
from salestrata.sources.samples import SampleDataGenerator
from salestrata.sources.warehouse import Warehouse
from salestrata.streaming.jobs import build_bronze_ingest_job

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_DATASETS = {dataset.name: dataset for dataset in DATASETS}
_OPTIONS = {
    "--landing": dict(required=True, help="folder with the delivered files"),
    "--warehouse": dict(required=True, help="root folder of the tables"),
    "--database": dict(help="catalog database in which to name Gold tables and marts"),
    "--loaded-at": dict(
        type=datetime.fromisoformat, help="default: each file's arrival"
    ),
    "--infer-schema": dict(
        action="store_true", help="go by header names and infer types"
    ),
    "--drop-added-columns": dict(
        action="store_true", help="load the declared fields only"
    ),
    "--max-null-pct": dict(
        type=float, default=MAX_NULL_PCT, help="limit of the orders gate"
    ),
    "--run-id": dict(help="resumes the run of that id; default: today's date"),
    "--until": dict(default="marts", help="the last step to run, such as gold"),
    "--only-new-loads": dict(
        action="store_true", help="merge new loads instead of rebuilding"
    ),
    "--retry-delay": dict(
        type=float, default=180, help="seconds before a failed step is retried"
    ),
    "--with-products": dict(action="store_true", help="also build Silver products"),
    "--dataset": dict(choices=_DATASETS, default=ORDERS.name),
    "--every": dict(help="keep running at this interval, such as '5 minutes'"),
    "--first": dict(type=date.fromisoformat, required=True),
    "--last": dict(type=date.fromisoformat, required=True),
    "--orders": dict(type=int, default=SampleDataGenerator.orders),
    "--customers": dict(type=int, default=SampleDataGenerator.customers),
    "--products": dict(type=int, default=SampleDataGenerator.products),
    "--seed": dict(type=int, default=SampleDataGenerator.seed),
    "--inactive-since": dict(type=date.fromisoformat, required=True),
    "--now": dict(
        type=datetime.fromisoformat, help="the job's clock; default: the present"
    ),
    "--then": dict(
        type=datetime.fromisoformat, help="the past moment that a job looks back to"
    ),
    "--report-date": dict(type=date.fromisoformat, help="default: yesterday"),
    "--data": dict(required=True, help="an extract, a warehouse or a landing folder"),
    "--output": dict(
        help="new folder for the whole result as Parquet; default: print a preview"
    ),
    "table": dict(help="layer and name, such as marts.fct_daily_sales"),
    "job": dict(
        choices=discover_jobs(), metavar="job", help="one of the names from 'jobs'"
    ),
}
_WAREHOUSE_OPTIONS = ("--warehouse", "--database")
_INGEST_OPTIONS = ("--landing", "--loaded-at", "--infer-schema", "--drop-added-columns")
_COMMANDS: dict[str, tuple[Callable[[Arguments], None], Sequence[str]]] = {}


def _register_command(name: str, *options: str):
    def register(handler: Callable[[Arguments], None]) -> Callable[[Arguments], None]:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _get_warehouse(args: Arguments) -> Warehouse:
    return Warehouse(build_session(), args.warehouse, args.database)


def _get_landing_folder(args: Arguments) -> Folder:
    return Folder(build_session(), args.landing)


def _get_load_time(args: Arguments) -> Column | None:
    return timestamp_literal(args.loaded_at) if args.loaded_at else None


def _get_read_options(args: Arguments) -> dict[str, bool]:
    return {
        "infer_schema": args.infer_schema,
        "keep_added": not args.drop_added_columns,
    }


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(30, truncate=40)


@_register_command(
    "generate", "--landing", "--orders", "--customers", "--products", "--seed"
)
def _generate(args: Arguments) -> None:
    """Write synthetic CSV files to a landing folder."""
    SampleDataGenerator(args.orders, args.customers, args.products, args.seed).deliver(
        _get_landing_folder(args)
    )


@_register_command(
    "run",
    *_WAREHOUSE_OPTIONS,
    *_INGEST_OPTIONS,
    *("--max-null-pct", "--run-id", "--until", "--only-new-loads", "--retry-delay"),
)
def _run_nightly(args: Arguments) -> None:
    """Run or resume the nightly job, from ingestion to marts."""
    job = NightlyRun(
        _get_warehouse(args),
        _get_landing_folder(args),
        run_id=args.run_id or utc_now().date().isoformat(),
        loaded_at=_get_load_time(args),
        max_null_pct=args.max_null_pct,
        only_new_loads=args.only_new_loads,
        retry_delay_seconds=args.retry_delay,
        **_get_read_options(args),
    )
    log.info(
        "run %s completed: %s",
        job.run_id,
        ", ".join(job.run(args.until)) or "nothing new",
    )


@_register_command("bronze", *_WAREHOUSE_OPTIONS, *_INGEST_OPTIONS)
def _ingest_bronze(args: Arguments) -> None:
    """Append CSV files from the landing folder to Bronze."""
    bronze.run(
        _get_warehouse(args),
        _get_landing_folder(args),
        _get_load_time(args),
        **_get_read_options(args),
    )


@_register_command(
    "bronze-json", *_WAREHOUSE_OPTIONS, "--landing", "--loaded-at", "--dataset"
)
def _ingest_bronze_json(args: Arguments) -> None:
    """Append a dataset's JSON Lines files from the landing folder to Bronze."""
    bronze.ingest_json(
        _get_warehouse(args),
        _DATASETS[args.dataset],
        _get_landing_folder(args),
        _get_load_time(args),
    )


@_register_command("watch", *_WAREHOUSE_OPTIONS, "--landing", "--dataset", "--every")
def _stream_bronze(args: Arguments) -> None:
    """Stream new CSV files into Bronze with exactly-once semantics."""
    dataset = _DATASETS[args.dataset]
    stream_df = stream_csv(_get_landing_folder(args) / dataset.name, dataset)
    job = build_bronze_ingest_job(_get_warehouse(args), dataset, stream_df)
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()


@_register_command("silver", *_WAREHOUSE_OPTIONS, "--max-null-pct", "--with-products")
def _rebuild_silver(args: Arguments) -> None:
    """Rebuild Silver from the full Bronze history."""
    datasets = DATASETS if args.with_products else (ORDERS, CUSTOMERS)
    silver.run(_get_warehouse(args), args.max_null_pct, datasets)


@_register_command("suite", *_WAREHOUSE_OPTIONS)
def _rebuild_silver_with_suite(args: Arguments) -> None:
    """Rebuild Silver, gated by the full suite of twenty data quality checks."""
    warehouse = _get_warehouse(args)
    histories = {
        dataset: read_bronze_history(warehouse, dataset) for dataset in DATASETS
    }
    raise_on_failure(screening.validate_and_promote(warehouse, histories))


@_register_command("gold", *_WAREHOUSE_OPTIONS)
def _rebuild_gold(args: Arguments) -> None:
    """Rebuild Gold from Silver."""
    gold.run(_get_warehouse(args))


@_register_command("refresh", *_WAREHOUSE_OPTIONS, "--max-null-pct")
def _refresh(args: Arguments) -> None:
    """Merge the new Bronze loads into Silver and Gold."""
    incremental.catch_up(_get_warehouse(args), args.max_null_pct)


@_register_command("marts", *_WAREHOUSE_OPTIONS)
def _build_marts(args: Arguments) -> None:
    """Build and test the staging view and the marts."""
    raise_on_failure(marts.run(_get_warehouse(args)))


@_register_command("backfill", *_WAREHOUSE_OPTIONS, "--first", "--last")
def _backfill(args: Arguments) -> None:
    """Recompute daily sales from Silver for a date range."""
    warehouse = _get_warehouse(args)
    orders = warehouse.silver(ORDERS.name).read()
    incremental.backfill_daily_sales(warehouse, orders, args.first, args.last)


@_register_command("compact", *_WAREHOUSE_OPTIONS, "--dataset")
def _compact(args: Arguments) -> None:
    """Remove re-sent duplicates from a Bronze history."""
    warehouse = _get_warehouse(args)
    dataset = _DATASETS[args.dataset]
    repairs.compact_history(warehouse, dataset, warehouse.bronze(dataset.name).read())


@_register_command("rollback", *_WAREHOUSE_OPTIONS, "--max-null-pct")
def _rollback(args: Arguments) -> None:
    """Rebuild Silver orders, excluding loads over the null threshold from this and future runs."""
    warehouse = _get_warehouse(args)
    repairs.roll_back_bad_loads(
        warehouse, read_bronze_history(warehouse, ORDERS), args.max_null_pct
    )


@_register_command("erase", *_WAREHOUSE_OPTIONS, "--inactive-since")
def _erase_pii(args: Arguments) -> None:
    """Erase inactive customers' names and emails, and print the old folders left to delete."""
    warehouse = _get_warehouse(args)
    customers, orders = (
        warehouse.silver(dataset.name).read() for dataset in (CUSTOMERS, ORDERS)
    )
    inactive_customers = privacy.find_inactive_customers(
        customers, orders, args.inactive_since
    )
    for path in privacy.erase_customers(warehouse, inactive_customers):
        print(path)


@_register_command("show", "table", *_WAREHOUSE_OPTIONS, "--output")
def _show_table(args: Arguments) -> None:
    """Preview a table or export it as Parquet."""
    _write_or_show(_get_warehouse(args).table(args.table).read(), args)


@_register_command("verdicts", *_WAREHOUSE_OPTIONS, "--output")
def _list_check_results(args: Arguments) -> None:
    """List the results of past checks and tests, newest first."""
    _write_or_show(
        read_check_history(_get_warehouse(args)).orderBy("checked_at", ascending=False),
        args,
    )


@_register_command("jobs")
def _list_jobs(_: Arguments) -> None:
    """List the built-in reports, audits and models."""
    for name, job in discover_jobs().items():
        print(f"{name:30} {job.__doc__.splitlines()[0]}")


@_register_command(
    "query", "job", "--data", "--output", "--now", "--then", "--report-date"
)
def _run_query(args: Arguments) -> None:
    """Run a built-in job without modifying its input folder."""
    job = discover_jobs()[args.job]
    now = args.now or utc_now()
    report_date = args.report_date or now.date() - timedelta(days=1)
    date_params = {"now": now, "then": args.then, "report_date": report_date}
    job_kwargs = {
        name: date_params[name]
        for name in inspect.signature(job).parameters
        if name in date_params
    }
    if None in job_kwargs.values():
        raise SystemExit(f"{args.job} needs --then")
    _write_or_show(job(build_session(), args.data, **job_kwargs), args)


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salestrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("salestrata").setLevel(logging.INFO)
    try:
        args.action(args)
    except GateFailure as exc:
        log.error("stopped: %s", exc)
        return 1
    except RetriesExhausted as exc:
        log.error("gave up: %s", exc)
        return 2
    return 0
