"""Near-duplicate detection with 64-bit SimHash fingerprints and multi-index hashing.

The search follows Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index
Hashing", 2012. Two similar fingerprints must be nearly identical in at least one segment, so each
fingerprint probes a small Hamming ball around every segment in that segment's hash table.
Candidate pairs are then verified on all 64 bits. The search has no false negatives.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from salestrata.llm.batches import get_list_offsets, get_segment_ids
from salestrata.llm.corpus import (
    join_documents,
    row_key,
    materialise,
    text_or_empty,
    words,
)
from salestrata.operators.components import connected_components
from salestrata.operators.skew import SkewProfile

_BITS = 64
_FINGERPRINT_BATCH_ROWS = 512


def _compute_majority_bits(hashes: pa.ListArray) -> np.ndarray:
    """Return, for each list, the bits that are set in more than half of its values."""
    offsets = get_list_offsets(hashes)
    bin_offsets = get_segment_ids(offsets) * 256
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    majority_bits = []
    for byte in hashes.flatten().to_numpy().view(np.uint8).reshape(-1, 8).T:
        counts = np.bincount(bin_offsets + byte, minlength=256 * len(hashes)).reshape(
            -1, 256
        )
        majority_bits.append(
            2 * (counts.astype(np.float64) @ byte_to_bits) > np.diff(offsets)[:, None]
        )
    return np.packbits(np.hstack(majority_bits)).view(np.int64)


def _compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for hashes in batches:
        for start in range(0, len(hashes), _FINGERPRINT_BATCH_ROWS):
            yield pa.array(
                _compute_majority_bits(hashes.slice(start, _FINGERPRINT_BATCH_ROWS))
            )


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``row_key`` and SimHash ``fingerprint`` of every row.

    Shingles are word n-grams with ASCII letters lowercased, joined by a space and hashed with XXH64
    (seed 42). Every occurrence of a shingle counts. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a text without words has fingerprint 0.
    """
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenised = docs.select(
        row_key().alias("row_key"), words(lowercased).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - shingle_words + 1, lit(1)))
    hashes = transform(
        starts,
        lambda start: xxhash64(array_join(F.slice("words", start, shingle_words), " ")),
    )
    simhash_udf = arrow_udf(_compute_fingerprints, "long")
    hashed = tokenised.select(
        "row_key", when(size("words") > 0, hashes).alias("hashes")
    )
    return hashed.select("row_key", simhash_udf("hashes").alias("fingerprint"))


def _build_bitmask(bits) -> int:
    """Return a signed 64-bit integer with only the given bits set."""
    return sum(-(2**bit) if bit == _BITS - 1 else 2**bit for bit in bits)


def _build_probes(max_distance: int, segments: int) -> list[tuple[int, int]]:
    """Return the probes to run for each fingerprint, as (table mask, flip mask) pairs.

    The sum of (radius + 1) over the Hamming balls just exceeds ``max_distance``, so at least one
    ball must match. Each table is keyed by its segment plus a stripe of the remaining bits, which
    splits the hot buckets of heavily duplicated texts. Probing one more stripe than the remaining
    number of differing bits guarantees that no match is missed.
    """
    radius, remainder = divmod(max_distance, segments)
    probes = []
    for segment in range(segments):
        segment_bits = range(
            segment * _BITS // segments, (segment + 1) * _BITS // segments
        )
        other_bits = [bit for bit in range(_BITS) if bit not in segment_bits]
        for n_flips in range(radius + (segment <= remainder)):
            for stripe in range(max_distance - n_flips + 1):
                table_mask = _build_bitmask(
                    [*segment_bits, *other_bits[stripe :: max_distance + 1]]
                )
                probes += [
                    (table_mask, _build_bitmask(flips))
                    for flips in combinations(segment_bits, n_flips)
                ]
    return sorted(set(probes))


def _long_array_literal(values) -> Column:
    return lit(list(values)).cast("array<long>")


def find_near_duplicate_pairs(
    distinct_fingerprints: DataFrame, max_distance: int = 2, segments: int = 2
) -> DataFrame:
    """Pair each ``fingerprint`` with every smaller ``peer`` within ``max_distance`` bits.

    The input must be deduplicated. A pair is returned once for each hash table that finds it.
    """
    table_masks, flip_masks = zip(*_build_probes(max_distance, segments))
    fingerprint = col("fingerprint")
    table_mask = col("table")
    flip_mask = col("flip")

    def bucket_key(value):
        return xxhash64(table_mask, value.bitwiseAND(table_mask)).alias("bucket")

    entries = distinct_fingerprints.withColumn(
        "table", explode(_long_array_literal(sorted(set(table_masks))))
    )
    entries = entries.select(bucket_key(fingerprint), fingerprint.alias("peer"))
    probe_masks = arrays_zip(
        _long_array_literal(table_masks).alias("table"),
        _long_array_literal(flip_masks).alias("flip"),
    )
    # Two fingerprints would find each other through the same flip, so probe in one direction only.
    probes = distinct_fingerprints.select(fingerprint, inline(probe_masks)).filter(
        fingerprint.bitwiseXOR(flip_mask) <= fingerprint
    )
    probes = probes.select(
        bucket_key(fingerprint.bitwiseXOR(flip_mask)),
        fingerprint,
        (flip_mask != 0).alias("flipped"),
    )
    skew = SkewProfile.measure(probes, ["bucket"], "fingerprint")
    # Force a sort-merge join: Spark would size both sides from their narrow input and broadcast one.
    return (
        skew.join(probes, entries.hint("merge"), "bucket", "inner")
        .filter(col("flipped") | (col("peer") < fingerprint))
        .filter(bit_count(fingerprint.bitwiseXOR(col("peer"))).between(1, max_distance))
        .select(
            greatest(fingerprint, "peer").alias("fingerprint"),
            least(fingerprint, "peer").alias("peer"),
        )
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, segments: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Groups are the connected components of fingerprints that differ in at most ``max_distance``
    bits. Fingerprints are deduplicated before the search. Null and empty texts have fingerprint 0,
    which is matched like any other. Sharing an id does not link rows. Rows with a null id are still
    grouped, and ``component_id`` is null only if every id in the group is null. ``row_key``
    identifies the row and ``keeper`` its group's representative row. Other columns are ignored, and
    an empty input gives an empty result.

    Every joined table grows with the corpus, so none is broadcast.
    """
    fingerprinted = materialise(fingerprints(docs, shingle_words))
    sort_key = struct(col("row_key.doc_id").isNull().alias("unnamed"), "row_key")
    distinct_fingerprints = materialise(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("best"))
    )
    edges = find_near_duplicate_pairs(
        distinct_fingerprints.select("fingerprint"), max_distance, segments
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    components = distinct_fingerprints.join(roots.hint("merge"), "fingerprint", "left")
    components = materialise(
        components.withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives = (
        components.groupBy("root")
        .agg(F.min("best")["row_key"].alias("keeper"))
        .hint("merge")
    )
    groups = SkewProfile.measure(components, ["root"], "fingerprint").join(
        components, representatives, "root", "inner"
    )
    groups = groups.select("fingerprint", "keeper").hint("merge")
    skew = SkewProfile.measure(fingerprinted, ["fingerprint"], "row_key")
    return skew.join(fingerprinted, groups, "fingerprint", "inner").select(
        "row_key.doc_id",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        "row_key",
        "keeper",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the smallest id, preserving the schema."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    representatives = groups.select(col("keeper").alias("row_key")).distinct()
    return join_documents(docs, representatives, row_key()).select("doc.*")
