"""Supervised text quality classifier. The network is trained on a bounded sample and scores each text in full."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from watchdesk.llm.batches import map_texts
from watchdesk.llm.byte_network import CHUNK_BYTES, ByteNetwork, split_into_chunks
from watchdesk.runtime import union_all

MIN_QUALITY_SCORE = 0.3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 2000,
    chunks_per_example: int = 8,
    seed: int = 0,
) -> ByteNetwork:
    """Train a model to predict ``labels.quality`` (0 or 1, keyed by ``doc_id``) from the text alone.

    Samples up to ``examples_per_label`` documents per label by id hash, and up to ``chunks_per_example`` evenly
    spaced chunks per document (8 MB by default). Scores reflect the class balance of the sample. Labels that are
    null, conflicting or have no matching document are ignored; if none remain, every text scores 0.5.
    """
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .filter(col("label") == col("highest"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .select("doc_id", "label", xxhash64("doc_id", lit(seed)).alias("draw"))
    )
    label_dfs = (valid_labels.filter(col("label") == label) for label in (0, 1))
    sampled_labels = union_all(
        df.orderBy("draw").limit(examples_per_label) for df in label_dfs
    )

    def sample_chunks(texts: pa.Array) -> list[bytes]:
        return [
            _sample_chunks_evenly(text, chunks_per_example)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]

    # Deduplicate to one training example per doc_id.
    training_df = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "label",
            map_texts(col("text"), sample_chunks, "binary").alias("chunks"),
        )
        .groupBy("doc_id", "label")
        .agg(F.min("chunks").alias("chunks"))
    )
    examples = sorted(training_df.collect())
    chunks = [
        np.frombuffer(example["chunks"], np.uint8).reshape(-1, CHUNK_BYTES)
        for example in examples
    ]
    return ByteNetwork.fit(chunks, [example["label"] for example in examples], seed)


def quality_score(text: Column, model: ByteNetwork) -> Column:
    """Return the probability that the text is high quality. Null is scored as empty text (one chunk of padding)."""
    return map_texts(
        text,
        lambda texts: model.score(texts.cast(pa.large_binary()).to_pylist()),
        "double",
    )


def drop_low_quality(
    docs: DataFrame, model: ByteNetwork, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, preserving all columns."""
    return docs.filter(quality_score(col("text"), model) >= min_score)


def _sample_chunks_evenly(text: bytes, max_chunks: int) -> bytes:
    chunks = split_into_chunks(text)
    return chunks[
        np.linspace(0, len(chunks) - 1, min(max_chunks, len(chunks)))
        .round()
        .astype(int)
    ].tobytes()
