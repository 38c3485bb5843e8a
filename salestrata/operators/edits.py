"""MERGE, UPDATE and DELETE for stored tables.

Each operation finds the affected partitions with a column-pruned scan, then rewrites only those.
A merge shuffles the batch and the existing rows that may match its keys; other rows are copied
without a shuffle. Readers see the previous snapshot until the new one is fully written.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from salestrata.operators.frames import avoid_broadcast_if_large
from salestrata.operators.membership import build_bloom_predicate
from salestrata.operators.versions import get_latest_records
from salestrata.sources.folders import materialized
from salestrata.sources.schemas import require_same_schema
from salestrata.sources.tables import TableSnapshot, Table, rebalance_by_partition


@dataclass(frozen=True)
class Merge:
    """Table snapshots before and after a merge. ``before`` is None if the merge creates the table.

    ``removed`` and ``added`` hold the deleted and inserted rows, all within ``partitions`` (None
    means all partitions). ``near_batch`` is a predicate that matches every row whose key is in
    the batch, with a few false positives.
    """

    before: TableSnapshot | None
    after: TableSnapshot
    removed: DataFrame
    added: DataFrame
    partitions: set[str] | None
    near_batch: Column

    @classmethod
    def of_nothing(cls, table: Table) -> Merge:
        snapshot = table.contents()
        empty_df = snapshot.read(partitions=())
        return cls(snapshot, snapshot, empty_df, empty_df, set(), lit(False))

    def rewritten(self) -> DataFrame:
        """Read the affected partitions from the post-merge snapshot."""
        return self.after.read(self.partitions)


def _build_merge(
    before: TableSnapshot,
    batch: DataFrame,
    key: str,
    batch_always_wins: bool,
    exit_stack: ExitStack,
) -> Merge:
    batch_keys = avoid_broadcast_if_large(batch.select(key))
    may_match = build_bloom_predicate(batch, key, exit_stack)

    def join_batch_keys(df: DataFrame, how: str = "left_semi") -> DataFrame:
        return df.filter(may_match).join(batch_keys, key, how)

    partitions = before.partitions_of(batch.unionByName(join_batch_keys(before.read())))
    existing = before.read(partitions)
    removed = join_batch_keys(existing)
    added = (
        batch
        if batch_always_wins
        else get_latest_records(batch.unionByName(removed), [key])
    )
    rebalanced = rebalance_by_partition(
        added.unionByName(join_batch_keys(existing, "left_anti")), before.partition_by
    )
    after = before.rewrite(
        partitions, rebalanced.unionByName(existing.filter(~may_match))
    )
    return Merge(before, after, removed, added, partitions, may_match)


@contextmanager
def staged_merge(
    table: Table,
    batch: DataFrame,
    key: str,
    batch_always_wins: bool = False,
    widen: bool = False,
) -> Iterator[Merge]:
    """Stage a merge without publishing it, so that the result can be validated first.

    The batch is read once: its latest row per key is materialized for the duration of the context.
    Its schema must match the table's or, with ``widen``, match on the shared columns.
    """
    if not table.exists():
        initial = table.stage(get_latest_records(batch, [key]))
        yield Merge(
            None, initial, initial.read(partitions=()), initial.read(), None, lit(True)
        )
        return
    before, batch = (
        table.contents().widened_for(batch) if widen else (table.contents(), batch)
    )
    require_same_schema(batch.schema, before.schema)
    deduplicated = get_latest_records(batch.select(*before.schema.names), [key])
    with materialized(deduplicated) as latest, ExitStack() as exit_stack:
        yield _build_merge(before, latest, key, batch_always_wins, exit_stack)


def upsert(table: Table, batch: DataFrame, key: str) -> None:
    """Upsert the batch's latest row per key, even if the existing row is newer."""
    with staged_merge(table, batch, key, batch_always_wins=True) as merge:
        table.publish(merge.after)


def merge_newest(table: Table, batch: DataFrame, key: str) -> None:
    """Merge a batch, keeping the latest row per key. Safe for replayed or out-of-order batches."""
    with staged_merge(table, batch, key) as merge:
        table.publish(merge.after)


def compute_sync_actions(
    target: DataFrame, source: DataFrame, key: str, compare_columns: Sequence[str]
) -> DataFrame:
    """Return the ``action`` per key that syncs target to source. Both must have unique keys.

    Insert and update actions include the source row; keep and delete include the target row.
    """
    old, new = col("old"), col("new")
    is_changed = struct(*(old[c] for c in compare_columns)) != struct(
        *(new[c] for c in compare_columns)
    )
    action = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(is_changed, "update")
    )
    output_row = when(col("action").isin("insert", "update"), new).otherwise(old)
    row = struct(*target.columns)
    return (
        target.select(key, row.alias("old"))
        .join(source.select(key, row.alias("new")), key, "full")
        .withColumn("action", action.otherwise("keep"))
        .select("action", output_row.alias("row"))
        .select("action", "row.*")
    )


def update_where(
    table: Table, condition: Column, assignments: Mapping[str, Column]
) -> None:
    """Update rows where the condition is true. All expressions use the pre-update values."""
    before = table.contents()
    updates = {
        c: when(condition, new).otherwise(col(c)) for c, new in assignments.items()
    }
    if partitions := before.partitions_of(before.read().filter(condition)):
        table.publish(
            before.rewrite(partitions, before.read(partitions).withColumns(updates))
        )


def delete_where(table: Table, condition: Column) -> None:
    """Delete rows where the condition is true. Rows where it is null are retained."""
    before = table.contents()
    if partitions := before.partitions_of(before.read().filter(condition)):
        retained = before.read(partitions).filter(~condition.eqNullSafe(True))
        table.publish(before.rewrite(partitions, retained))
