"""Find the rows and values that cause a check to fail."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    count,
    explode,
    lit,
    lower,
    size,
    when,
)

from salestrata.quality.checks import Check, no_failures, is_unaccepted


def find_null_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null in the given columns, with the column named in ``column_name``."""
    null_columns = array(*(when(col(column).isNull(), column) for column in columns))
    return df.withColumn("column_name", explode(null_columns)).filter(
        col("column_name").isNotNull()
    )


def _count_by_value(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(count("*").alias("n_records"))


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value, with its row count in ``n_records``."""
    return _count_by_value(df.filter(col(column).isNotNull()), column).filter(
        "n_records > 1"
    )


def find_unaccepted_values(df: DataFrame, column: str, accepted: Sequence) -> DataFrame:
    """Return each non-null value not in ``accepted``, with its row count in ``n_records``."""
    return _count_by_value(df.filter(is_unaccepted(column, accepted)), column)


def suggest_accepted_value(column: str, accepted: Sequence[str]) -> Column:
    """Suggest an accepted value by prefix match, ignoring case and surrounding whitespace.

    Returns null if the input is blank, has no match or has multiple matches.
    """
    prefix = lower(btrim(column, lit(" \t\N{NO-BREAK SPACE}")))
    matches = F.filter(
        lit(list(accepted)), lambda value: lower(value).startswith(prefix)
    )
    return when((prefix != "") & (size(matches) == 1), matches[0])


def no_duplicate_values(column: str) -> Check:
    """Check that non-null values are unique. Counts duplicated values rather than excess rows."""
    return no_failures("unique", column, lambda df: find_duplicate_values(df, column))


def no_unaccepted_values(column: str, accepted: Sequence) -> Check:
    """Check that non-null values are accepted. Counts distinct invalid values rather than rows."""
    return no_failures(
        "accepted_values",
        column,
        lambda df: find_unaccepted_values(df, column, accepted),
    )
