"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

Fingerprints that agree on all bits of a mask share a bucket. Whenever two fingerprints differ in at most ``radius``
bits, at least one mask excludes all of those bits, so there are no false negatives. Oversized buckets are split with
another mask family over the remaining unmasked bits, which bounds the size of any bucket a task holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    row_number,
    size,
    struct,
    to_json,
    xxhash64,
)

from watchdesk.llm.batches import map_texts
from watchdesk.llm.columns import constant
from watchdesk.operators.components import connected_components
from watchdesk.operators.joins import join_dimension
from watchdesk.runtime import ScratchSpace, materialize, union_all

BITS = 64
HASH_SEED = 42
MAX_BUCKET = 2048
_HASH_BATCH_SIZE = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, bigint ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Fingerprints are connected if their Hamming distance is at most ``radius``. Texts with no words have fingerprint
    0 and are matched like any other. ``component_id`` is null only if every id in the component is null.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    components = _assign_components(fingerprints, radius)
    representatives = join_dimension(
        components.drop("leader"), _select_representatives(components), "root"
    ).select("fingerprint", "leader")
    return join_dimension(fingerprints, representatives, "fingerprint").select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per component, choosing the smallest id (nulls last) and preserving all columns."""
    join_keys = ["id", "text_hash"]
    representatives = _select_representatives(
        _assign_components(_compute_fingerprints(docs, shingle_words), radius)
    ).select("leader.*")
    representative_keys = representatives.select(
        coalesce("doc_id", lit(0)).alias("id"), "text_hash"
    )
    keyed_df = docs.select(
        coalesce("doc_id", lit(0)).alias("id"), _text_hash(), struct("*").alias("row")
    )

    # Spark drops duplicate rows before the shuffle, and the join reuses that partitioning.
    tiebreaker = to_json(col("row").dropFields("text"))
    dedup_window = Window.partitionBy(*join_keys).orderBy(
        isnull("row.doc_id"), tiebreaker
    )
    deduplicated_df = keyed_df.withColumn(
        "repeat", row_number().over(dedup_window)
    ).filter(col("repeat") == 1)
    return deduplicated_df.join(representative_keys, join_keys, "left_semi").select(
        "row.*"
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the text's 64-bit SimHash: each bit is set if it is set in more than half of the shingle hashes.

    Only ASCII letters are lowercased, and duplicate shingles count each time they occur.
    """

    def hash_batch(texts: pa.Array) -> list[int]:
        return [
            _simhash(encoded, shingle_words)
            for encoded in texts.cast(pa.large_binary()).to_pylist()
        ]

    return map_texts(text, hash_batch, "bigint")


def build_covering_masks(base_mask: int, radius: int) -> list[int]:
    """Build masks extending ``base_mask`` such that any ``radius`` free bits are all excluded by at least one mask.

    Each free bit is assigned a non-zero binary vector of length ``radius + 1``. The mask for a vector ``v`` contains
    the bits whose dot product with ``v`` is odd. Any ``radius`` vectors are all orthogonal to some non-zero ``v``.
    """
    # Put the unit vectors first so that every mask gains a bit even when few bits are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(BITS) if not base_mask >> bit & 1]
    bit_vectors = [(bit, vectors[i % len(vectors)]) for i, bit in enumerate(free_bits)]
    return sorted(
        {
            base_mask
            | sum((vector & v).bit_count() % 2 << bit for bit, vector in bit_vectors)
            for v in vectors
        }
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``(src, dst)`` edges between the distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of pairs within Hamming distance ``radius``.
    """
    if 2 ** (radius + 1) > MAX_BUCKET:
        raise ValueError(f"a radius of {radius} needs too many masks")
    bucket_keys = ["mask", "masked"]
    pending, masks, buckets = (
        fingerprints.select("fingerprint", lit(0).cast("bigint").alias("mask")),
        [0],
        [],
    )
    # Each pass roughly halves the free bits, and a bucket with n free bits holds at most 2 ** n distinct values.
    # This takes three or four passes, and the number of masks does not depend on the data.
    while masks:
        mask_families = {
            mask: [
                _to_signed_int64(child_mask)
                for child_mask in build_covering_masks(mask % 2**BITS, radius)
            ]
            for mask in masks
        }
        child_masks = constant(mask_families, "map<string, array<bigint>>")[
            col("mask").cast("string")
        ]
        entries = pending.select("fingerprint", explode(child_masks).alias("mask"))
        entries = entries.withColumn(
            "masked", col("fingerprint").bitwiseAND(col("mask"))
        )

        oversized_buckets = scratch.keep(
            entries.groupBy(*bucket_keys).count().filter(col("count") > MAX_BUCKET),
            "crowded_buckets",
        )
        masks = [
            row["mask"] for row in oversized_buckets.select("mask").distinct().collect()
        ]
        if masks:
            flagged_entries = join_dimension(entries, oversized_buckets, bucket_keys)
            overflow = (
                flagged_entries.filter(col("count").isNotNull())
                .select("fingerprint", "mask")
                .distinct()
            )
            pending = scratch.keep(overflow, "crowded_fingerprints")
            entries = flagged_entries.filter(col("count").isNull())
        buckets.append(
            entries.groupBy(*bucket_keys).agg(
                collect_list("fingerprint").alias("members")
            )
        )

    candidate_buckets = union_all(buckets).filter(size("members") > 1).select("members")
    return candidate_buckets.mapInArrow(
        lambda batches: _find_spanning_edges(batches, radius), "src bigint, dst bigint"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprints = docs.select(
        "doc_id",
        _text_hash(),
        fingerprint(col("text"), shingle_words).alias("fingerprint"),
    )
    return materialize(fingerprints, "simhashes")


def _text_hash() -> Column:
    """Hash the text to distinguish rows that share a ``doc_id``."""
    return xxhash64("text").alias("text_hash")


def _assign_components(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return each distinct fingerprint with its representative row (``leader``) and component id (``root``)."""
    representative = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    ).alias("leader")
    with ScratchSpace(fingerprints.sparkSession) as scratch:
        distinct_fingerprints = scratch.keep(
            fingerprints.groupBy("fingerprint").agg(representative),
            "distinct_simhashes",
        )
        roots = connected_components(
            find_near_duplicate_edges(distinct_fingerprints, radius, scratch)
        ).withColumnRenamed("node", "fingerprint")
        components = distinct_fingerprints.join(
            roots, "fingerprint", "left"
        ).withColumn("root", coalesce("root", "fingerprint"))
        return materialize(components, "simhash_components")


def _select_representatives(components: DataFrame) -> DataFrame:
    return components.groupBy("root").agg(F.min("leader").alias("leader"))


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> BITS - 1 << BITS)


def _simhash(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() and split() only handle ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each bucket and emit at most one edge per fingerprint in each batch.

    Each edge points to the smallest fingerprint in the same connected component within the batch.
    """
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        bucket_sizes = batch["members"].value_lengths().to_numpy()
        nodes, node_indices = np.unique(members, return_inverse=True)
        bucket_end = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
        parent = np.arange(len(nodes))
        bits = members.view(np.uint64)
        positions = np.arange(len(members))
        for offset in count(1):
            positions = positions[positions + offset < bucket_end[positions]]
            if not len(positions):
                break
            match_positions = positions[
                np.bitwise_count(bits[positions] ^ bits[positions + offset]) <= radius
            ]
            _union_sets(
                parent,
                node_indices[match_positions],
                node_indices[match_positions + offset],
            )
        roots = _find_roots(parent, np.arange(len(nodes)))
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch(
            [nodes[is_non_root], nodes[roots[is_non_root]]], names=["src", "dst"]
        )


def _union_sets(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parent, left)
        right = _find_roots(parent, right)
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parent[nodes]
    while not np.array_equal(roots, ancestors := parent[roots]):
        parent[nodes] = roots = ancestors
    return roots
