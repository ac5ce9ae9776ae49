"""Report queries that run the operators on a folder's ``documents`` table with production settings.

Texts, spans and token ids are reduced to counts and checksums, which are small enough to store and compare.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    col,
    concat,
    concat_ws,
    crc32,
    format_string,
    greatest,
    sha2,
    size,
    sort_array,
    transform,
)

from watchdesk.llm import (
    licenses,
    mixing,
    packing,
    pii,
    pii_candidates,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    token_files,
)
from watchdesk.llm.byte_network import ByteNetwork
from watchdesk.llm.pii_examples import generate_synthetic_examples
from watchdesk.llm.tokens import resolve_tokenizer_path
from watchdesk.runtime import scratch_folder

SEQUENCE_TOKENS = 1024
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 2
EXPORT_TOKENIZER = "word_bpe_49k.json"
EXPORT_END_ID = 1
SOURCE_WEIGHTS = (1, 2, 3)
FOLDS = 5


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fit_on_training_folds(docs: DataFrame, folder: str) -> ByteNetwork:
    """Train the quality model on the folder's ``labels`` table, excluding the held-out fold."""
    labels = docs.sparkSession.read.parquet(f"{folder}/labels.parquet")
    return quality_classifier.fit_quality_model(docs, labels.filter(~_is_held_out()))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's rule-based secret counts and checksum, plus all spans including random tokens."""
    secrets_df = secret_scan.find_secrets(read_documents(spark, folder))
    rule_spans = F.filter(
        "spans", lambda span: span["kind"].isin(*secret_scan.RULE_KINDS)
    )
    return _build_span_report(secrets_df, rule_spans, secret_scan.RULE_KINDS)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document piece's token id checksum and its position in a packed sequence."""
    docs = read_documents(spark, folder)
    pieces = packing.tokenize_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID, SEQUENCE_TOKENS
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the quality rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality_df = quality_rules.evaluate_quality(read_documents(spark, folder))
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality score, its predicted label and whether it is in the held-out fold."""
    docs = read_documents(spark, folder)
    score = quality_classifier.quality_score(
        col("text"), fit_on_training_folds(docs, folder)
    )
    scored_df = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= quality_classifier.MIN_QUALITY_SCORE).cast("int")
    )


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's exact license phrase positions, all labels and best similarity score (0 if no match)."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return licenses.find_licenses(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        size("phrases").cast("bigint").alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "notices.label")).alias("labels"),
        greatest(
            (size("phrases") > 0).cast("double"), array_max("notices.likeness")
        ).alias("score"),
        _format_spans(col("notices"), "label").alias("spans"),
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's source size and target, and the number of words it contributes to the mix."""
    docs = read_documents(spark, folder)
    copies_df = mixing.count_copies(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return copies_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def export_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files to scratch space, and read back each document's offset, length and checksum."""
    output_path = scratch_folder(spark, "token_files")
    token_files.write_tokens(
        read_documents(spark, folder),
        output_path,
        resolve_tokenizer_path(EXPORT_TOKENIZER),
        EXPORT_END_ID,
    )
    checksum = arrow_udf(_compute_checksums, "bigint")("ids")
    checksums_df = (
        token_files.read_tokens(spark, output_path)
        .withColumn("ids_crc32", checksum)
        .drop("ids")
    )
    return token_files.with_start_offsets(checksums_df).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def scan_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's rule-based PII counts and checksum, plus all spans including model detections."""
    pii_df = pii.find_pii(
        read_documents(spark, folder), pii.PiiModel.fit(generate_synthetic_examples())
    )
    return _build_span_report(
        pii_df,
        F.filter("spans", lambda span: span["by_rule"]),
        pii_candidates.RULE_KINDS,
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(0)


def _build_span_report(
    spans_df: DataFrame, rule_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    checksum = sha2(_format_spans(rule_spans, "kind"), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_spans, kinds),
        checksum,
        _format_spans(col("spans"), "kind").alias("spans"),
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    return array_join(
        transform(
            spans,
            lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
        ),
        ",",
    )


def _compute_checksums(ids: pa.Array) -> pa.Array:
    values = ids.values.to_numpy().astype("<i4", copy=False)
    offsets = ids.offsets.to_pylist()
    return pa.array(
        [zlib.crc32(values[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )
