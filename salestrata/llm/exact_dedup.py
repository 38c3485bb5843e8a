"""Sort-based exact deduplication using only DataFrame operations.

The normalised bytes are range-partitioned on sampled bounds, with one range per shuffle task.
Spark's external sort makes duplicates adjacent, and each text is compared in full with the previous
one. Heavily duplicated texts are sampled often, so range bounds fall inside these skewed groups and
spread them over several partitions. Their runs are merged afterwards, again by full-text
comparison: hashes are used only for partitioning, never to determine equality.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc_nulls_last,
    lag,
    lit,
    lower,
    lpad,
    regexp_replace,
    row_number,
    rpad,
    struct,
    substring,
    trim,
    unhex,
    when,
    xxhash64,
)

from salestrata.llm.corpus import WHITESPACE_PATTERN, materialise, text_or_empty
from salestrata.operators.frames import get_shuffle_partitions

Normaliser = Callable[[Column], Column]

_SAMPLES_PER_RANGE = 32
# A partition key consists of a content prefix, a hash of the full content and a hash of the id.
_LEADING_BYTES = 16
_CONTENT_BYTES = _LEADING_BYTES + 8
_KEY_BYTES = _CONTENT_BYTES + 8


def unchanged(text: Column) -> Column:
    return text


def ignoring_case_and_spacing(text: Column) -> Column:
    return trim(regexp_replace(lower(text), f"{WHITESPACE_PATTERN}+", " "))


def _build_partition_key(content: Column) -> Column:
    """Build a fixed-size partition key that sorts by the content's leading bytes."""
    prefix = rpad(substring(content, 1, _LEADING_BYTES), _LEADING_BYTES, lit(b"\0"))
    hashes = (
        unhex(lpad(F.hex(xxhash64(column)), 16, "0")) for column in (content, "doc_id")
    )
    return concat(prefix, *hashes)


def _sample_range_bounds(docs_df: DataFrame, key: Column) -> list[bytes]:
    """Sample each range's lower bound. Sample size depends only on the shuffle partition count."""
    fraction = min(
        1.0,
        _SAMPLES_PER_RANGE * get_shuffle_partitions(docs_df) / max(docs_df.count(), 1),
    )
    sample = sorted(
        bytes(row[0]) for row in docs_df.sample(fraction, seed=0).select(key).collect()
    )
    return sorted({bytes(_KEY_BYTES), *sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]})


def _partition_by_range(df: DataFrame, bounds: Sequence[bytes]) -> DataFrame:
    """Repartition documents by ``range``, found by a binary search of the bounds for ``key``.

    ``on_edge`` flags rows whose text may have duplicates in another range.
    """
    steps = [2**power for power in reversed(range(len(bounds).bit_length()))]
    packed_bounds = lit(b"".join(bounds))

    def get_bound(index, size=_KEY_BYTES):
        return substring(packed_bounds, index * _KEY_BYTES + 1, size)

    def advance(low, step):
        can_advance = (low + step < len(bounds)) & (get_bound(low + step) <= col("key"))
        return when(can_advance, low + step).otherwise(low)

    assigned_df = df.withColumn("range", aggregate(lit(steps), lit(0), advance))
    boundary_keys = [
        get_bound(col("range") + offset, _CONTENT_BYTES) for offset in (0, 1)
    ]
    is_boundary = substring("key", 1, _CONTENT_BYTES).isin(boundary_keys)
    assigned_df = assigned_df.select("doc", "range", is_boundary.alias("on_edge"))
    return assigned_df.repartitionById(len(bounds), "range")


def _build_keep_order(column: str, keep: str) -> Column:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    return asc_nulls_last(column) if keep == "smallest" else desc_nulls_last(column)


def _mark_duplicate_runs(
    docs_df: DataFrame, normalise: Normaliser, keep: str
) -> DataFrame:
    """Number the runs of equal texts in each range, flagging each preferred row with ``opens``.

    That row also has ``shared_content`` set if the run is on a range boundary. There are at most
    two such rows per range, unless different texts have the same partition key.
    """
    key = _build_partition_key(normalise(text_or_empty()).cast("binary"))
    keyed_df = docs_df.select(struct("*").alias("doc"), key.alias("key"))
    keyed_df = _partition_by_range(
        keyed_df, _sample_range_bounds(docs_df.select("doc_id", "text"), key)
    )
    content = normalise(text_or_empty("doc.text")).cast("binary")
    range_window = Window.partitionBy("range").orderBy(
        "content", _build_keep_order("doc_id", keep)
    )
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        keyed_df.withColumns({"doc_id": col("doc.doc_id"), "content": content})
        .withColumn(
            "opens", ~lag("content").over(range_window).eqNullSafe(col("content"))
        )
        .withColumn("run", count_if("opens").over(cumulative_window))
        .withColumn(
            "shared_content", when(col("opens") & col("on_edge"), col("content"))
        )
        .drop("content", "on_edge")
    )


def _resolve_boundary_runs(runs_df: DataFrame, keep: str) -> DataFrame:
    """Return the first row of each boundary run, flagging exactly one per text with ``leads``."""
    content_window = Window.partitionBy("shared_content").orderBy(
        _build_keep_order("doc_id", keep), "range"
    )
    boundary_df = runs_df.filter(col("shared_content").isNotNull())
    return boundary_df.withColumn("leads", row_number().over(content_window) == 1)


def mark_exact_duplicates(
    docs_df: DataFrame,
    normalise: Normaliser = unchanged,
    keep: str = "smallest",
    with_text: bool = True,
) -> DataFrame:
    """Mark duplicates by adding or replacing the ``keep_id``, ``group_size`` and ``kept`` columns.

    Exactly one row is kept per normalised text: the one with the smallest (or largest) id. Null ids
    sort last, and only one of any identical rows is kept. Null and empty texts are treated as
    equal. Empty input gives an empty result. ``with_text=False`` drops the text from the result,
    which avoids materialising the sorted corpus.
    """
    runs_df = _mark_duplicate_runs(docs_df, normalise, keep)
    if not with_text:
        runs_df = runs_df.withColumn("doc", col("doc").dropFields("text"))
    agg_fn = F.min if keep == "smallest" else F.max
    run_window = Window.partitionBy("range", "run")
    content_window = Window.partitionBy("shared_content")
    runs_df = materialise(
        runs_df.withColumns(
            {
                "run_id": agg_fn("doc_id").over(run_window),
                "run_size": count("*").over(run_window),
            }
        )
    )
    groups_df = _resolve_boundary_runs(runs_df, keep).select(
        "range",
        "run",
        "leads",
        agg_fn("run_id").over(content_window).alias("text_id"),
        F.sum("run_size").over(content_window).alias("text_size"),
    )
    dedup_columns = {
        "keep_id": coalesce("text_id", "run_id"),
        "group_size": coalesce("text_size", "run_size"),
        "kept": col("opens") & coalesce("leads", lit(True)),
    }
    marked_doc = col("doc")
    for name, value in dedup_columns.items():
        marked_doc = marked_doc.withField(name, value)
    joined_df = runs_df.join(broadcast(groups_df), ["range", "run"], "left")
    return joined_df.select(marked_doc.alias("doc")).select("doc.*")


def drop_exact_duplicates(
    docs_df: DataFrame, normalise: Normaliser = unchanged, keep: str = "smallest"
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with exactly the input columns."""
    run_starts_df = materialise(
        _mark_duplicate_runs(docs_df, normalise, keep).filter("opens")
    )
    duplicate_runs_df = (
        _resolve_boundary_runs(run_starts_df, keep)
        .filter(~col("leads"))
        .select("range", "run")
    )
    return run_starts_df.join(
        broadcast(duplicate_runs_df), ["range", "run"], "left_anti"
    ).select("doc.*")
