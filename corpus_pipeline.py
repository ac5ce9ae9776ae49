"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous stage's output.

A stage takes the Spark session, a documents DataFrame and the input directory. All stages but the last preserve
the input schema. See the operators for how null texts, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from watchdesk.llm import (
    mixing,
    packing,
    quality_classifier,
    queries,
    secret_scan,
    simhash,
)
from watchdesk.llm.resuming import fingerprint_files, load_or_compute
from watchdesk.llm.tokens import resolve_tokenizer_path
from watchdesk.runtime import ScratchSpace, materialize
from watchdesk.session import start_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop the documents it rejects."""
    return quality_classifier.drop_low_quality(
        docs, queries.fit_on_training_folds(docs, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a marker; the rest of the document is still useful training data."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count. Copies keep the original id."""
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document copy into pieces, each with a checksum and a position in a packed sequence."""
    tokenizer_path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer_path, queries.PACKING_END_ID, queries.SEQUENCE_TOKENS
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each output is written as Parquet and deleted once the next is written, so scratch space holds at most two.
    """
    docs = queries.read_documents(spark, sf_dir)
    *upstream_stages, (last_name, last_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for name, stage in upstream_stages:
            docs = scratch.keep_only(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output under ``work_dir`` and skip completed stages.

    Checkpoints are keyed by a fingerprint of the input files. Use a new ``work_dir`` after changing a stage.
    """
    input_fingerprint = fingerprint_files(
        spark, [f"{sf_dir}/documents.parquet", f"{sf_dir}/labels.parquet"]
    )
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = load_or_compute(
            spark,
            f"{work_dir}/{input_fingerprint}/{name}",
            partial(stage, spark, docs, sf_dir),
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--work",
        help="folder that keeps the stages' results, so that a stopped run can go on",
    )
    args = parser.parse_args()
    spark = start_session(SparkSession.builder)
    pieces = (
        run_with_checkpoints(spark, args.source, args.work)
        if args.work
        else run(spark, args.source)
    )
    packing.assemble_sequences(pieces).write.parquet(args.output)


if __name__ == "__main__":
    main()
