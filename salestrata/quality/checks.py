"""Declarative data-quality checks.

A check is a set of aggregate expressions, not an action. ``evaluate`` combines all checks that need
no join or grouping of their own into one aggregation, and reports every check even if some fail.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from salestrata.functions.clock import hours_between, timestamp_literal, utc_now
from salestrata.functions.money import sum_or_zero
from salestrata.functions.values import normalise_timestamp
from salestrata.operators.frames import union_all
from salestrata.operators.skew import group_sizes
from salestrata.sources.schemas import detect_schema_drift

WHOLE_TABLE = "*"


@dataclass(frozen=True, eq=False)
class Check:
    """A data-quality rule for a table.

    ``observed``, ``passed`` and the metrics in ``figures`` are aggregates. They run over the table
    itself or, for a rule that needs a join or grouping of its own, over ``view(table)``.
    """

    name: str
    column: str
    observed: Column
    passed: Column
    figures: Mapping[str, Column] = field(default_factory=dict)
    view: Callable[[DataFrame], DataFrame] | None = None


def evaluate(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check: position, name, column, observed value, result and metrics.

    A check whose observed value is undefined, such as a percentage of zero rows, fails.
    """
    reports = []
    for view in dict.fromkeys(check.view for check in checks):
        view_checks = {
            check_no: check
            for check_no, check in enumerate(checks, 1)
            if check.view is view
        }
        metric_names = dict.fromkeys(
            name for check in view_checks.values() for name in check.figures
        )
        results = [
            struct(
                lit(check_no).alias("check_no"),
                lit(check.name).alias("check_name"),
                lit(check.column).alias("column_name"),
                check.observed.cast("double").alias("observed"),
                check.passed.eqNullSafe(True).alias("passed"),
                *(
                    check.figures.get(name, lit(None)).alias(name)
                    for name in metric_names
                ),
            )
            for check_no, check in view_checks.items()
        ]
        summary = (view(df) if view else df).agg(array(*results).alias("results"))
        reports.append(summary.select(inline("results")))
    return union_all(reports)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100, total)


def within_pct(part: Column, total: Column, limit_pct: float) -> Column:
    """Return whether a percentage is at most the limit, compared exactly: 7 in 100 is within 7%."""
    return part * 100 <= total * lit(Decimal(str(limit_pct)))


def is_out_of_range(column: str, bounds: tuple[float, float]) -> Column:
    """Return true for NaN and values outside the inclusive bounds, and null for null input."""
    return ~col(column).between(*bounds)


def is_unaccepted(column: str, accepted: Sequence) -> Column:
    """Return true for a non-null value that is not in ``accepted``."""
    if None in accepted:
        raise ValueError("null always passes and would disable the list; leave it out")
    return col(column).isNotNull() & ~col(column).isin(*accepted)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def build_key_lookup(parent_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys with ``known`` set to true, to flag matches in a left join."""
    return parent_df.select(key).distinct().withColumn("known", lit(True))


def no_rows_where(
    name: str, column: str, condition: Column, **metrics: Column
) -> Check:
    """Check that no row matches the condition. Reports the number of matching rows."""
    violations = count_if(condition)
    metrics = {**metrics, "total_rows": count("*"), "violations": violations}
    return Check(name, column, violations, violations == 0, metrics)


def no_failures(
    name: str, column: str, find_failures: Callable[[DataFrame], DataFrame]
) -> Check:
    """Check that ``find_failures`` returns no rows. Reports the number of rows returned."""
    return Check(name, column, count("*"), count("*") == 0, view=find_failures)


def not_empty(total: Column | None = None) -> Check:
    """Check that the table has rows. Reports the row count; pass ``total`` if pre-aggregated."""
    total = count("*") if total is None else total
    return Check("not_empty", WHOLE_TABLE, total, total > 0)


def not_null(column: str) -> Check:
    """Check that the column has no nulls. An empty table passes."""
    return no_rows_where("not_null", column, col(column).isNull())


def null_rate(column: str, max_null_pct: float = 0) -> Check:
    """Check that the null rate is within the limit. NaN is not null; an empty table fails."""
    return null_rate_from_counts(
        column, count_if(col(column).isNull()), count("*"), max_null_pct
    )


def null_rate_from_counts(
    column: str, null_count: Column, total: Column, max_null_pct: float
) -> Check:
    """Build a ``null_rate`` check from pre-aggregated counts."""
    passed = (total > 0) & within_pct(null_count, total, max_null_pct)
    metrics = {
        "max_null_pct": lit(max_null_pct),
        "total_rows": total,
        "null_rows": null_count,
    }
    return Check("null_rate", column, percentage(null_count, total), passed, metrics)


def unique(*keys: str, apart: bool = False) -> Check:
    """Check that the key is unique, treating nulls as equal. Reports the number of excess rows.

    By default this shares a scan with the other checks, which suits one key per table. With
    several, each task holds a copy of its rows per key. Set ``apart`` to count a key in a separate
    aggregation, which keeps task size bounded.
    """
    total, view = count("*"), None
    if apart:
        distinct = count("*")
        total = sum_or_zero("rows")
        view = partial(group_sizes, keys=keys)
    elif len(keys) == 1:
        # Counting the column without a struct avoids a shuffle when the data is partitioned by it.
        distinct = count_distinct(keys[0]) + (count(keys[0]) < count("*")).cast("long")
    else:
        distinct = count_distinct(struct(*keys))
    duplicates = total - distinct
    metrics = {"total_rows": total, "distinct_keys": distinct, "duplicates": duplicates}
    return Check("unique", ",".join(keys), duplicates, duplicates == 0, metrics, view)


def in_range(column: str, bounds: tuple[float, float]) -> Check:
    """Check that values are within the inclusive bounds. Null passes; NaN fails."""
    lower, upper = (lit(float(bound)) for bound in bounds)
    return no_rows_where(
        "range",
        column,
        is_out_of_range(column, bounds),
        min_value=lower,
        max_value=upper,
    )


def positive(column: str) -> Check:
    """Check that values are greater than zero. Null and NaN pass."""
    return no_rows_where("positive", column, col(column) <= 0)


def accepted_values(column: str, accepted: Sequence) -> Check:
    """Check that non-null values exactly match an accepted value. Reports the invalid row count."""
    return no_rows_where("accepted_values", column, is_unaccepted(column, accepted))


def has_parent(
    column: str, parent_df: DataFrame, parent_key: str | None = None
) -> Check:
    """Check referential integrity. Reports the number of orphan rows, including null keys.

    Rows are counted per key before the join, so hot keys do not skew it.
    """

    def count_rows_per_key(child_df: DataFrame) -> DataFrame:
        lookup = build_key_lookup(
            parent_df.select(col(parent_key or column).alias("key")), "key"
        )
        counts = child_df.groupBy(col(column).alias("key")).agg(
            count("*").alias("rows")
        )
        return counts.join(lookup, "key", "left")

    orphans = sum_or_zero(when(col("known").isNull(), col("rows")))
    metrics = {
        "total_rows": sum_or_zero("rows"),
        "orphan_rows": orphans,
        "null_key_rows": sum_or_zero(when(col("key").isNull(), col("rows"))),
    }
    return Check(
        "referential_integrity",
        column,
        orphans,
        orphans == 0,
        metrics,
        count_rows_per_key,
    )


def reconciles_with(source_df: DataFrame, max_variance_pct: float) -> Check:
    """Check that the row count is within a percentage of the source's. An empty source fails."""

    def union_with_source(target_df: DataFrame) -> DataFrame:
        return source_df.select(lit(True).alias("is_source")).union(
            target_df.select(lit(False))
        )

    expected = count_if("is_source")
    actual = count_if(~col("is_source"))
    diff = F.abs(expected - actual)
    passed = (expected > 0) & within_pct(diff, expected, max_variance_pct)
    metrics = {"source_rows": expected, "target_rows": actual}
    return Check(
        "reconcile",
        WHOLE_TABLE,
        percentage(diff, expected),
        passed,
        metrics,
        union_with_source,
    )


def is_fresh(column: str, max_age_hours: float, now: datetime | None = None) -> Check:
    """Check that the latest timestamp, date or timestamp string is no older than the limit.

    Reports its age in hours. A future value passes; an empty or all-null column fails.
    """
    latest = F.max(normalise_timestamp(col(column)))
    age = hours_between(latest, timestamp_literal(now or utc_now()))
    return Check("freshness", column, age, age <= max_age_hours, {"latest_at": latest})


def _schema_check(
    name: str, find_mismatches: Callable[[StructType], Sequence[str]]
) -> Check:
    def get_mismatched_columns(df: DataFrame) -> DataFrame:
        names = lit(list(find_mismatches(df.schema))).cast("array<string>")
        return df.sparkSession.range(1).select(explode(names).alias("name"))

    metrics = {"faulty_columns": concat_ws(",", sort_array(collect_list("name")))}
    return Check(
        name, WHOLE_TABLE, count("*"), count("*") == 0, metrics, get_mismatched_columns
    )


def has_columns(expected: Sequence[str]) -> Check:
    """Check that all expected columns exist, ignoring order and type. Reads no rows."""
    return _schema_check(
        "columns", lambda schema: sorted({*expected} - {*schema.names})
    )


def has_schema(expected: StructType) -> Check:
    """Check for missing columns, extra columns and type mismatches. Reads no rows."""
    return _schema_check(
        "schema", lambda schema: sum(detect_schema_drift(schema, expected), [])
    )
