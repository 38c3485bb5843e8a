"""Parquet tables with atomic writes.

Spark's ``overwrite`` mode deletes a table before it writes the new one, so a failed job loses the
table and a job cannot read the table it replaces. Here every write is staged in a new directory and
committed by replacing a small manifest that lists the current directories::

    <table>/data/_write=<id>/[<partition column>=<value>/]part-*.parquet
    <table>/current.json

There is no version history. A table supports only one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DateType, IntegralType, StructType

from salestrata.sources.folders import Folder
from salestrata.sources.schemas import require_same_schema

_MANIFEST_FILE = "current.json"
# Spark reads this as a partition column; the "w" stops it from inferring a numeric type for the ID.
_WRITE_DIR_PREFIX = "_write=w"
# Spark's partition value for nulls. An unpartitioned table has only this partition.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.partition("/")[2].partition("=")[2]) or _NULL_PARTITION


def _parse_write_dir(folder: str) -> str:
    return folder.partition("/")[0]


def rebalance_by_partition(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance rows by the partition column, splitting skewed partitions across tasks.

    Otherwise every task writes a file to every partition, producing millions of small files.
    """
    return df if partition_by is None else df.hint("rebalance", partition_by)


@dataclass(frozen=True)
class IdempotencyKey:
    """Identifies a single write by a given writer, so that retries can be detected."""

    writer: str
    write_id: str


@dataclass(frozen=True)
class TableSnapshot:
    """The data directories and lineage of a staged or published table version.

    ``derived_from`` is the ``fingerprint`` of the upstream tables, and ``loaded_up_to`` is the last
    directory processed from each append-only source. ``replaces`` is the fingerprint of the
    snapshot that was current when this one was staged.
    """

    data: Folder
    schema: StructType
    partition_by: str | None
    folders: list[str] = field(default_factory=list)
    receipts: dict[str, str] = field(default_factory=dict)
    derived_from: str | None = None
    loaded_up_to: dict[str, str] = field(default_factory=dict)
    replaces: str | None = None

    def _in_order(self, df: DataFrame) -> DataFrame:
        return df.select(
            *("`" + name.replace("`", "``") + "`" for name in self.schema.names)
        )

    def paths(self, partitions: Collection[str] | None = None) -> list[str]:
        selected = [
            f
            for f in self.folders
            if partitions is None or _parse_partition_value(f) in partitions
        ]
        return [(self.data / folder).path for folder in selected]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions. Partition column filters also prune."""
        reader = self.data.spark.read.schema(self.schema)
        paths = self.paths(partitions)
        if self.partition_by and paths:
            reader = reader.option("basePath", self.data.path)
        return self._in_order(reader.parquet(*paths))

    def appended_after(self, folder: str | None) -> TableSnapshot:
        """Return the data appended after ``folder``, or all data if the table was since overwritten."""
        start = self.folders.index(folder) + 1 if folder in self.folders else 0
        return replace(self, folders=self.folders[start:])

    def _label(self) -> Column:
        value = col(self.partition_by) if self.partition_by else lit(None)
        return coalesce(value.cast("string"), lit(_NULL_PARTITION))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        if self.partition_by is None:
            return set() if df.isEmpty() else {_NULL_PARTITION}
        partitions_df = df.select(self.partition_by).distinct().select(self._label())
        return {value for (value,) in partitions_df.collect()}

    def lies_in(self, partitions: Collection[str]) -> Column:
        """Build a predicate on the partition column that matches the given partitions."""
        return self._label().isin(sorted(partitions))

    def widened_for(self, df: DataFrame) -> tuple[TableSnapshot, DataFrame]:
        """Merge both schemas, filling each side's missing columns with nulls. No files are rewritten."""
        new_fields = df.drop(*self.schema.names).schema.toNullable()
        missing_fields = [
            column for column in self.schema if column.name not in df.columns
        ]
        null_cols = {
            column.name: lit(None).cast(column.dataType) for column in missing_fields
        }
        return replace(
            self, schema=StructType([*self.schema, *new_fields])
        ), df.withColumns(null_cols)

    def rewrite(self, partitions: Collection[str], df: DataFrame) -> TableSnapshot:
        """Stage a new snapshot that drops the given partitions and adds the rows in ``df``."""
        require_same_schema(df.schema, self.schema)
        target = self.data.claim(_WRITE_DIR_PREFIX)
        with target.discarded_on_failure():
            self._in_order(df).write.parquet(target.path, partitionBy=self.partition_by)
        added = [target.name]
        if self.partition_by:
            added = [
                f"{target.name}/{name}"
                for name in target.names(f"{self.partition_by}=*")
            ]
        retained = [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) not in partitions
        ]
        return replace(self, folders=retained + added, derived_from=None)


def fingerprint(*snapshots: TableSnapshot) -> str:
    """Return a hash that changes whenever the data in any of the snapshots changes."""
    return hashlib.sha256(
        json.dumps([snapshot.folders for snapshot in snapshots]).encode()
    ).hexdigest()


@dataclass(frozen=True)
class Table:
    """A Parquet table with an optional date or integer partition column and an optional SQL view."""

    home: Folder
    name: str
    partition_by: str | None = None
    sql_name: str | None = None

    def exists(self) -> bool:
        return self.home.contains(_MANIFEST_FILE)

    def contents(self) -> TableSnapshot:
        if not self.exists():
            raise FileNotFoundError(
                f"{self.name} was never written in {self.home.path}"
            )
        manifest = json.loads(self.home.read_text(_MANIFEST_FILE))
        snapshot = TableSnapshot(
            self.home / "data", StructType.fromJson(manifest.pop("schema")), **manifest
        )
        return replace(snapshot, replaces=fingerprint(snapshot))

    def read(self) -> DataFrame:
        return self.contents().read()

    def read_or_empty(self, schema: str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist."""
        return (
            self.read()
            if self.exists()
            else self.home.spark.read.schema(schema).parquet()
        )

    def has_applied(self, receipt: IdempotencyKey | None) -> bool:
        """Return whether the idempotency key matches its writer's latest write to this table."""
        if receipt is None or not self.exists():
            return False
        return self.contents().receipts.get(receipt.writer) == receipt.write_id

    def emptied(self, schema: StructType) -> TableSnapshot:
        """Return an empty snapshot for a full overwrite. Only the idempotency keys carry over."""
        partition_col = self.partition_by
        if partition_col and not isinstance(
            schema[partition_col].dataType, (DateType, IntegralType)
        ):
            raise TypeError(f"folder names cannot hold every value of {partition_col}")
        empty = TableSnapshot(self.home / "data", schema, partition_col)
        if not self.exists():
            return empty
        published = self.contents()
        return replace(empty, receipts=published.receipts, replaces=published.replaces)

    def stage(self, df: DataFrame, **lineage: object) -> TableSnapshot:
        """Stage a full overwrite, which readers do not see until it is published.

        ``lineage`` may set the snapshot's ``derived_from`` and ``loaded_up_to``.
        """
        staged = self.emptied(df.schema).rewrite(
            (), rebalance_by_partition(df, self.partition_by)
        )
        return replace(staged, **lineage)

    @contextmanager
    def on_trial(self, staged: TableSnapshot) -> Iterator[None]:
        """Wrap validation of a staged snapshot, deleting its unpublished data if the block raises."""
        published = self.contents().folders if self.exists() else []
        try:
            yield
        except Exception:
            for write_dir in {*map(_parse_write_dir, staged.folders)} - {
                *map(_parse_write_dir, published)
            }:
                (staged.data / write_dir).discard()
            raise

    def publish(
        self, staged: TableSnapshot, receipt: IdempotencyKey | None = None
    ) -> None:
        """Commit a staged snapshot. Fails if another writer has published since it was staged."""
        if staged.replaces != (self.contents().replaces if self.exists() else None):
            raise FileExistsError(f"{self.name} has changed since this write began")
        manifest = {
            "schema": staged.schema.jsonValue(),
            "partition_by": staged.partition_by,
            "folders": staged.folders,
            "receipts": staged.receipts
            | ({receipt.writer: receipt.write_id} if receipt else {}),
            "derived_from": staged.derived_from,
            "loaded_up_to": staged.loaded_up_to,
        }
        self.home.replace_text(_MANIFEST_FILE, json.dumps(manifest))
        if self.sql_name:
            self.register()

    def replace(
        self, df: DataFrame, receipt: IdempotencyKey | None = None, **lineage: object
    ) -> None:
        """Overwrite the table. ``df`` may be derived from the table itself."""
        if not self.has_applied(receipt):
            self.publish(self.stage(df, **lineage), receipt)

    def append(
        self, df: DataFrame, receipt: IdempotencyKey | None = None, widen: bool = False
    ) -> None:
        """Append rows without rewriting existing files, creating the table if needed.

        ``df`` must match the table's schema. With ``widen``, only the shared columns must match.
        """
        if not self.exists():
            self.replace(df, receipt)
        elif not self.has_applied(receipt):
            snapshot, df = (
                self.contents().widened_for(df) if widen else (self.contents(), df)
            )
            require_same_schema(df.schema, snapshot.schema)
            self.publish(
                snapshot.rewrite((), rebalance_by_partition(df, snapshot.partition_by)),
                receipt,
            )

    def unused_folders(self) -> list[Folder]:
        """List the write directories that were superseded or never published."""
        snapshot = self.contents()
        active_dirs = {*map(_parse_write_dir, snapshot.folders)}
        return [
            snapshot.data / name
            for name in snapshot.data.names()
            if name not in active_dirs
        ]

    def register(self) -> None:
        """Create or replace the table's SQL view over its current snapshot."""
        if "." in self.sql_name:
            scans = [
                f"SELECT * FROM parquet.`{path}`" for path in self.contents().paths()
            ]
            create_or_replace_view(
                self.home.spark, self.sql_name, " UNION ALL ".join(scans)
            )
        else:
            self.read().createOrReplaceTempView(self.sql_name)


def split_and_overwrite(
    df: DataFrame,
    condition: Column,
    matched_table: Table,
    unmatched_table: Table,
    *drop_cols: str,
) -> None:
    """Split rows on a condition and overwrite two unpartitioned tables in a single write.

    ``drop_cols`` are dropped from ``matched_table`` only.
    """
    staging_dir = matched_table.home.claim("dividing-")
    outputs = {
        "true": (matched_table, df.drop(*drop_cols)),
        "false": (unmatched_table, df),
    }
    try:
        flagged_df = df.withColumn("_chosen", condition.eqNullSafe(True))
        flagged_df.write.parquet(staging_dir.path, partitionBy="_chosen")
        for flag, (table, schema_df) in outputs.items():
            staged = table.emptied(schema_df.schema)
            if staging_dir.contains(f"_chosen={flag}"):
                target = staged.data.claim(_WRITE_DIR_PREFIX)
                (staging_dir / f"_chosen={flag}").move_to(target)
                staged = replace(staged, folders=[target.name])
            table.publish(staged)
    finally:
        staging_dir.discard()


def create_or_replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view: permanent if the name is database-qualified, otherwise temporary."""
    view_type = "VIEW" if "." in name else "TEMPORARY VIEW"
    spark.sql(f"CREATE OR REPLACE {view_type} {name} AS {query}")
