"""Quality gate between layers: data is published to a table only after all its checks pass."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from salestrata.functions.clock import utc_now
from salestrata.quality.checks import WHOLE_TABLE, Check, evaluate
from salestrata.sources.tables import Table
from salestrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CHECK_RESULT_SCHEMA = "table_name string, check_name string, column_name string, observed double, passed boolean"


class CheckResult(NamedTuple):
    """The outcome of one check. ``passed`` is None for a check that was skipped."""

    table_name: str
    check_name: str
    column_name: str
    observed: float | None
    passed: bool | None

    @property
    def status(self) -> str:
        return {True: "pass", False: "fail", None: "skipped"}[self.passed]

    def __str__(self) -> str:
        return f"{self.table_name}: {self.check_name}({self.column_name}) observed {self.observed}"


class GateFailure(Exception):
    """Raised when checks fail. The message lists the failures; ``verdicts`` holds all results."""

    def __init__(self, results: Iterable[CheckResult]) -> None:
        self.verdicts = list(results)
        self.failures = [result for result in self.verdicts if result.passed is False]
        super().__init__("; ".join(map(str, self.failures)))


def _record_results(table: Table, outcomes: Iterable[Sequence]) -> list[CheckResult]:
    """Log check results and write them to the table's ``checks`` directory."""
    results = [CheckResult(table.name, *outcome) for outcome in outcomes]
    for result in results:
        level = logging.INFO if result.passed else logging.WARNING
        log.log(level, "%s %s", result.status, result)
    audit_fields = {"checked_at": utc_now().isoformat()}
    lines = "".join(
        json.dumps(audit_fields | result._asdict()) + "\n" for result in results
    )
    (table.home / "checks").create_text(f"{uuid.uuid4().hex}.jsonl", lines)
    return results


def read_check_history(warehouse: Warehouse) -> DataFrame:
    """Read all recorded check results for the warehouse's tables, with their timestamps."""
    reports = warehouse.root / "*/*/checks"
    paths = [f"{reports.path}/*.jsonl"] if reports.last_name("*.jsonl") else []
    return warehouse.spark.read.schema(
        f"checked_at timestamp_ntz, {CHECK_RESULT_SCHEMA}"
    ).json(paths)


def run_checks(
    df: DataFrame, table: Table, checks: Sequence[Check]
) -> list[CheckResult]:
    """Eagerly check a table's current or candidate data and record the results in check order."""
    report = sorted(
        evaluate(df, checks).select("check_no", *CheckResult._fields[1:]).collect()
    )
    return _record_results(table, (row[1:] for row in report))


def skip_checks(table: Table, checks: Sequence[Check]) -> list[CheckResult]:
    """Record the checks as skipped for a table that was not built."""
    return _record_results(
        table, ((check.name, check.column, None, None) for check in checks)
    )


def raise_on_failure(results: Sequence[CheckResult]) -> None:
    """Raise ``GateFailure`` if any check failed."""
    if any(result.passed is False for result in results):
        raise GateFailure(results)


def require_rows(df: DataFrame, table: Table) -> None:
    """Raise ``GateFailure`` on empty input. Unlike a count, this stops reading at the first row."""
    if df.isEmpty():
        raise GateFailure(
            _record_results(table, [("not_empty", WHOLE_TABLE, 0.0, False)])
        )


def promote(
    df: DataFrame, table: Table, checks: Sequence[Check], **lineage: object
) -> list[CheckResult]:
    """Overwrite the table if the data passes all checks; otherwise raise and leave it unchanged.

    Uses write-audit-publish: the data is computed once into a staging directory hidden from
    readers. The checks read only the columns they need, and the directory is deleted on failure.
    """
    staged = table.stage(df, **lineage)
    with table.on_trial(staged):
        results = run_checks(staged.read(), table, checks)
        raise_on_failure(results)
    table.publish(staged)
    return results
