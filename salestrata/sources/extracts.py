"""Input data for the built-in jobs: a shop's load histories and archived deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salestrata.datasets import AUDIT_COLUMNS, ORDERS, Dataset
from salestrata.sources.archive import ARCHIVE_SCHEMA, archive_files
from salestrata.sources.deliveries import csv_feed_folder, json_feed_folder
from salestrata.sources.folders import Folder
from salestrata.sources.histories import read_bronze_history
from salestrata.sources.warehouse import Warehouse


class Extract:
    """A folder of tables such as ``order_loads.parquet`` and ``customer_csv_lines.parquet``.

    Falls back to reading the folder as a warehouse for histories, or a landing folder for archives.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder)

    def _table(self, dataset: Dataset, suffix: str, schema: str) -> DataFrame | None:
        name = f"{dataset.key.removesuffix('_id')}_{suffix}.parquet"
        if not self.folder.contains(name):
            return None
        return self.spark.read.schema(schema).parquet((self.folder / name).path)

    def history(self, dataset: Dataset) -> DataFrame:
        """Return the dataset's full load history, typed and with audit columns."""
        if (df := self._table(dataset, "loads", dataset.history_schema)) is not None:
            return df
        bronze_df = read_bronze_history(
            Warehouse(self.spark, self.folder.path), dataset
        )
        return bronze_df.select(*dataset.columns, *AUDIT_COLUMNS)

    def order_batch(self) -> DataFrame:
        """Return the next batch of order loads, which is not in the history yet."""
        if (df := self._table(ORDERS, "batch", ORDERS.history_schema)) is None:
            raise FileNotFoundError(f"{self.folder.path} has no order_batch.parquet")
        return df

    def csv_lines(self, dataset: Dataset) -> DataFrame:
        """Return the line archive of the dataset's delivered CSV files."""
        df = self._table(dataset, "csv_lines", ARCHIVE_SCHEMA)
        return (
            archive_files(csv_feed_folder(self.folder, dataset)) if df is None else df
        )

    def json_lines(self, dataset: Dataset) -> DataFrame:
        """Return the line archive of the dataset's delivered JSON Lines files."""
        df = self._table(dataset, "json_lines", ARCHIVE_SCHEMA)
        return (
            archive_files(json_feed_folder(self.folder, dataset)) if df is None else df
        )
