"""Bin-pack documents into training sequences, splitting them only where their length requires it.

Only the histogram of piece lengths is collected to the driver. ``configuration_lp`` turns it into a list of slots,
and the n-th piece of each length is assigned to the n-th slot of that length.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from watchdesk.llm.batches import map_texts
from watchdesk.llm.columns import constant
from watchdesk.llm.configuration_lp import Configuration, plan_sequences
from watchdesk.llm.tokens import broadcast_encoder
from watchdesk.runtime import materialize

ID_BYTES = 4
_PIECES_SCHEMA = "array<struct<start: bigint, ids: binary>>"

# Most pieces are full-length, so they are ranked within hash buckets to avoid skew. This caps the number of
# buckets beyond one per length, which bounds the size of the bucket counts table.
MAX_BUCKETS = 100_000
MIN_PIECES_PER_BUCKET = 200


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, capacity: int
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, and ``ids`` as little-endian int32.

    ``eos_token_id`` is appended to each document, so a null or empty text yields one piece of length 1. Only
    documents longer than ``capacity`` are split. Their first piece may be shorter; the rest are full-length.
    """
    encode = broadcast_encoder(docs.sparkSession, tokenizer_path, eos_token_id)
    pieces = map_texts(
        col("text"),
        lambda texts: _split_documents(encode(texts), capacity),
        _PIECES_SCHEMA,
    )
    return docs.select("doc_id", posexplode_outer(pieces).alias("piece", "cut")).select(
        "doc_id",
        "piece",
        "cut.start",
        (F.length("cut.ids") / ID_BYTES).cast("bigint").alias("length"),
        "cut.ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence. Both are zero-based and leave no gaps.

    The assignment is deterministic, and every row gets its own slot, including duplicates.
    Pieces are bucketed by a hash of the whole row, so repeated or null document IDs do not cause skew.
    """
    rows = pieces.select("length", struct("*").alias("row"))
    pieces = materialize(rows.withColumn("draw", xxhash64("row")), "pieces")
    histogram = dict(pieces.groupBy("length").count().collect())
    bucket_size = max(MIN_PIECES_PER_BUCKET, -(-sum(histogram.values()) // MAX_BUCKETS))
    buckets_per_length = constant(
        [histogram.get(length, 0) // bucket_size + 1 for length in range(capacity + 1)],
        "array<bigint>",
    )
    bucketed = pieces.withColumn(
        "lot", pmod("draw", buckets_per_length[col("length").cast("int")])
    )

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "lot")
        .count()
        .select("length", "lot", preceding_count.alias("lot_start"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lot").orderBy("draw", "row.doc_id", "row.piece")
    )
    ranked = bucketed.withColumn("in_lot", rank_in_bucket).join(
        broadcast(bucket_offsets), ["length", "lot"]
    )

    slot = _assign_slot(
        plan_sequences(histogram, capacity),
        col("length"),
        col("lot_start") + col("in_lot") - 1,
    )
    packed_row = (
        col("row")
        .withField("sequence_id", col("slot.sequence_id"))
        .withField("offset", col("slot.offset"))
    )
    return (
        ranked.withColumn("slot", slot).select(packed_row.alias("row")).select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for masking."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            expr("parts.doc_id doc_ids"),
            expr("parts.offset offsets"),
        )
    )


def _split_documents(documents: pa.ListArray, capacity: int) -> pa.ListArray:
    """Split documents into zero-copy pieces by building new offsets over the same token ID buffer."""
    doc_offsets = documents.offsets.to_numpy().astype(np.int64)
    piece_counts = -(-np.diff(doc_offsets) // capacity)
    piece_offsets = np.concatenate([[0], np.cumsum(piece_counts)])
    reverse_ranks = np.repeat(piece_offsets[1:], piece_counts) - np.arange(
        piece_offsets[-1]
    )
    starts = np.maximum(
        np.repeat(np.diff(doc_offsets), piece_counts) - reverse_ranks * capacity, 0
    )

    byte_offsets = (
        np.append(np.repeat(doc_offsets[:-1], piece_counts) + starts, doc_offsets[-1])
        * ID_BYTES
    ).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(documents.values.to_numpy().astype("<i4", copy=False)),
    ]
    ids = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    pieces = pa.StructArray.from_arrays([pa.array(starts), ids], ["start", "ids"])
    return pa.ListArray.from_arrays(pa.array(piece_offsets, pa.int32()), pieces)


def _assign_slot(
    plan: dict[Configuration, int], length: Column, rank: Column
) -> Column:
    """Map a piece's rank within its length to a slot. A *run* is one position across all sequences of a configuration."""
    runs = sorted(
        (piece_length, first_sequence_id, offset, num_sequences)
        for (configuration, num_sequences), first_sequence_id in zip(
            plan.items(), accumulate(plan.values(), initial=0)
        )
        for piece_length, offset in zip(
            configuration, accumulate(configuration, initial=0)
        )
    )
    piece_lengths, first_sequence_ids, offsets, run_sizes = (
        np.array(runs, np.int64).reshape(-1, 4).T
    )
    first_slots = np.cumsum(run_sizes) - run_sizes

    def lookup_slots(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        slots = (
            first_slots[np.searchsorted(piece_lengths, lengths.to_numpy())]
            + ranks.to_numpy()
        )
        run_indices = np.searchsorted(first_slots, slots, "right") - 1
        fields = [
            first_sequence_ids[run_indices] + slots - first_slots[run_indices],
            offsets[run_indices],
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return arrow_udf(lookup_slots, "sequence_id bigint, offset bigint")(length, rank)
