"""Build a dataset's load history from the Bronze tables of its feeds."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from salestrata.datasets import INGESTED_AT, ORDERS, Dataset
from salestrata.functions.values import cast_columns
from salestrata.operators.frames import broadcast_if_small, union_all
from salestrata.sources.deliveries import CORRUPT_LINE
from salestrata.sources.tables import TableSnapshot, Table
from salestrata.sources.warehouse import Warehouse

REJECTED_LOADS = "rejected_loads"


def bronze_feeds(warehouse: Warehouse, dataset: Dataset) -> list[Table]:
    """Return the Bronze tables upstream of a Silver table: the CSV feed, the JSON feed or both."""
    tables = [warehouse.bronze(dataset.name), warehouse.bronze(dataset.json_name)]
    return [table for table in tables if table.exists()] or tables[:1]


def bronze_contents(warehouse: Warehouse, dataset: Dataset) -> dict[str, TableSnapshot]:
    return {table.name: table.contents() for table in bronze_feeds(warehouse, dataset)}


def get_high_watermarks(feeds: Mapping[str, TableSnapshot]) -> dict[str, str]:
    """Return each feed's latest data folder: its high watermark once Silver has processed it."""
    return {
        name: snapshot.folders[-1]
        for name, snapshot in feeds.items()
        if snapshot.folders
    }


def union_feeds(feeds: Iterable[DataFrame], dataset: Dataset) -> DataFrame:
    """Cast Bronze feeds to the dataset's types and union them into one history."""
    return union_all(cast_columns(df.drop(CORRUPT_LINE), dataset.types) for df in feeds)


def read_bronze_history(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    """Read all of a dataset's Bronze rows, cast to its declared types."""
    return union_feeds(
        (table.read() for table in bronze_feeds(warehouse, dataset)), dataset
    )


def trusted(warehouse: Warehouse, dataset: Dataset, history_df: DataFrame) -> DataFrame:
    """Return the history excluding order loads that were rolled back in this warehouse."""
    rejected_table = warehouse.audit(REJECTED_LOADS)
    if dataset != ORDERS or not rejected_table.exists():
        return history_df
    rejected_loads_df = broadcast_if_small(rejected_table.read().select(INGESTED_AT))
    return history_df.join(rejected_loads_df, INGESTED_AT, "left_anti").select(
        *history_df.columns
    )
