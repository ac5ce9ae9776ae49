"""Store a tokenized corpus as Parquet files sorted by ``doc_id`` and laid out for selective reads.

``doc_id`` and ``n_tokens`` are separate columns, so lengths and offsets can be computed without reading tokens. Files
and row groups cover disjoint ID ranges and every page is indexed, so a ``doc_id`` filter reads only matching pages.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    size,
    substring,
)

from watchdesk.llm.tokens import token_ids
from watchdesk.operators.sequences import with_preceding_sum
from watchdesk.runtime import materialize

SCHEMA = "doc_id bigint, n_tokens bigint, ids array<int>"

# Length of the text prefix used as a secondary range-partitioning key, for rows with a duplicate or null doc_id.
_SPLIT_CHARACTERS = 128


@dataclass(frozen=True)
class Layout:
    """Parquet layout settings. Dictionary encoding needs at most 16 bits per token ID for a typical vocabulary.

    The sorted ``doc_id`` column and ``n_tokens`` are always delta-encoded.
    """

    id_encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_documents: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.id_encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.id_encoding!r}")
        return {
            "compression": self.compression,
            # The Parquet v2 writer delta-encodes integer columns when dictionary encoding is disabled.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.id_encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            # Check page sizes often: document lengths vary too much to estimate them 100 rows ahead.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    layout: Layout = Layout(),
    files: int | None = None,
) -> None:
    """Tokenize each document, append ``end_id`` and write to ``output_dir``, which must not already exist.

    Null or empty text encodes to just ``end_id``. Rows are sorted by ``doc_id`` (nulls first), then by text.
    If ``files`` is not set, Spark chooses the file count from the input size.
    """
    texts = docs.select("doc_id", "text")
    partition_keys = ["doc_id", substring("text", 1, _SPLIT_CHARACTERS)]
    partitioned = (
        texts.repartitionByRange(files, *partition_keys)
        if files
        else texts.repartitionByRange(*partition_keys)
    )
    ids = token_ids(docs.sparkSession, col("text"), tokenizer_path, end_id)
    encoded = partitioned.sortWithinPartitions("doc_id", "text").select(
        "doc_id", ids.alias("ids")
    )
    output = encoded.select(
        "doc_id", size("ids").cast("bigint").alias("n_tokens"), "ids"
    )
    output.write.options(**layout.writer_options()).parquet(output_dir)


def read_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read documents with their ``file`` name and ``row`` index. Supports predicate pushdown and column pruning."""
    docs = spark.read.schema(SCHEMA).parquet(input_dir)
    return docs.select(
        "*",
        col("_metadata.file_name").alias("file"),
        col("_metadata.row_index").alias("row"),
    )


def with_start_offsets(docs: DataFrame) -> DataFrame:
    """Add ``start``, each document's token offset in the corpus, to the unfiltered output of ``read_tokens``.

    This shuffles rows by file, so drop or hash ``ids`` first if the tokens are not needed.
    """
    first_id = F.min(coalesce("doc_id", lit(-(2**63)))).alias("first_id")
    file_sizes = materialize(
        docs.groupBy("file").agg(first_id, F.sum("n_tokens").alias("size")),
        "token_file_sizes",
    )
    file_offsets = with_preceding_sum(
        file_sizes, [], ["first_id", "file"], col("size"), "start"
    ).select("file", "start")
    offset_in_file = F.sum("n_tokens").over(
        Window.partitionBy("file").orderBy("row")
    ) - col("n_tokens")
    return (
        docs.drop("start")
        .join(file_offsets, "file")
        .withColumn("start", col("start") + offset_in_file)
    )


def read_token_range(
    spark: SparkSession, input_dir: str, start: int, end: int
) -> DataFrame:
    """Read the token IDs at corpus offsets ``[start, end)``, such as one training worker's shard.

    Returns one row per overlapping document: ``doc_id`` and the ``start`` offset and ``ids`` of its slice.
    Documents are located from token counts alone, and only their ``ids`` pages are read.
    """
    docs = read_tokens(spark, input_dir)
    slice_start = greatest("start", lit(start))
    slice_end = least(col("start") + col("n_tokens"), lit(end))
    overlapping = materialize(
        with_start_offsets(docs.drop("ids")).filter(slice_start < slice_end),
        "token_range",
    )

    min_id, max_id, has_null = overlapping.agg(
        F.min("doc_id"), F.max("doc_id"), bool_or(isnull("doc_id"))
    ).first()
    candidates = docs.filter(
        col("doc_id").between(min_id, max_id) | (isnull("doc_id") & lit(has_null))
    )
    ids = F.slice(
        "ids",
        (slice_start - col("start") + 1).cast("int"),
        (slice_end - slice_start).cast("int"),
    )
    matched = candidates.join(
        overlapping.select("file", "row", "start"), ["file", "row"]
    )
    return matched.select("doc_id", slice_start.alias("start"), ids.alias("ids"))
