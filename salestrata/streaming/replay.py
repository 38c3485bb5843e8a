"""Replay stored rows through a streaming job, for an initial load or to rebuild its tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from salestrata.functions.clock import timestamp_literal
from salestrata.sources.folders import Folder


def split_at(
    df: DataFrame, timestamp_col: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into rows at or before ``cutoff`` and rows with a later or null timestamp."""
    within_cutoff = col(timestamp_col) <= timestamp_literal(cutoff)
    return df.filter(within_cutoff), df.filter(
        ~within_cutoff | col(timestamp_col).isNull()
    )


def write_to_landing(df: DataFrame, landing: Folder) -> None:
    """Append rows to the landing directory that a history stream reads from."""
    df.write.mode("append").parquet(landing.path)
