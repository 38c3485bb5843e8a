"""Warehouse layout: one directory per layer, with one subdirectory per table."""

from __future__ import annotations

from pyspark.sql import SparkSession

from salestrata.datasets import ORDERS
from salestrata.sources.folders import Folder
from salestrata.sources.tables import Table


class Warehouse:
    """The tables under one root directory. Silver orders are partitioned by order date.

    Gold tables and marts can be registered as permanent views in a ``database``, or as temporary
    views with ``session_views``. No job reads through those views, so warehouses that share a
    session remain isolated.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        session_views: bool = False,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.database = database
        self.session_views = session_views
        if database:
            spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
            )

    @classmethod
    def scratch(cls, spark: SparkSession, session_views: bool = False) -> Warehouse:
        """Create an empty warehouse on shared storage for the lifetime of the application."""
        return cls(spark, Folder.scratch(spark).path, session_views=session_views)

    def sql_name(self, name: str) -> str | None:
        """Return a table's SQL view name, or None if view registration is disabled."""
        if self.database:
            return f"{self.database}.{name}"
        return name if self.session_views else None

    def table(self, full_name: str) -> Table:
        """A table by layer and name, such as ``silver.orders``. It need not exist yet."""
        layer, _, name = full_name.partition(".")
        view_name = {"gold": f"gold_{name}", "marts": name}.get(layer)
        return Table(
            self.root / layer / name,
            full_name,
            partition_by="order_date" if full_name == f"silver.{ORDERS.name}" else None,
            sql_name=view_name and self.sql_name(view_name),
        )

    def bronze(self, name: str) -> Table:
        """Return a Bronze table: the append-only history of all loaded records."""
        return self.table(f"bronze.{name}")

    def silver(self, name: str) -> Table:
        """Return a Silver table: the typed current state."""
        return self.table(f"silver.{name}")

    def gold(self, name: str) -> Table:
        """Return a Gold table: business aggregates."""
        return self.table(f"gold.{name}")

    def mart(self, name: str) -> Table:
        """Return a mart table: a fact or dimension table for analysts."""
        return self.table(f"marts.{name}")

    def audit(self, name: str) -> Table:
        """Return an audit table: results of checks on the other layers."""
        return self.table(f"audit.{name}")
