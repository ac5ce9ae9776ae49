"""Replace text spans with a redaction marker using built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    col,
    concat,
    decode,
    encode,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from watchdesk.llm.columns import let, prefix_scan
from watchdesk.runtime import with_computed_once


def redact(docs: DataFrame, spans: Column, marker: str) -> DataFrame:
    """Replace the ``spans`` in each ``text`` with ``marker``, recomputing ``n_chars`` (if present) for changed rows."""
    nested_df = docs.select(struct("*").alias("row"), "text")
    redacted_df = with_computed_once(
        nested_df, replace_spans(col("text"), spans, marker).alias("clean")
    )
    row = col("row").withField("text", col("clean"))
    if "n_chars" in docs.columns:
        length = when(col("clean") != col("text"), F.length("clean")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    return redacted_df.select(row.alias("row")).select("row.*")


def replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace spans (``start``, ``end``) with ``marker``, merging overlapping or adjacent ones. Null stays null."""
    # UTF-32 is fixed-width, so it can be sliced at a code point without a scan. Its decoder drops one leading BOM.
    byte_order_mark = lit(b"\x00\x00\xfe\xff")

    def extract_gap_text(utf32_bytes: Column, gap: Column) -> Column:
        gap_bytes = substring(
            utf32_bytes, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
        )
        return decode(concat(byte_order_mark, gap_bytes), "UTF-32")

    def find_gaps(sorted_spans: Column) -> Column:
        starts = array_prepend(prefix_scan(sorted_spans["end"], greatest), 0)
        ends = array_append(sorted_spans["start"], F.length(text))
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )
        return F.filter(
            gaps,
            lambda gap, i: (gap["start"] < gap["end"])
            | (i == 0)
            | (i == size(sorted_spans)),
        )

    def build_redacted_text(sorted_spans: Column) -> Column:
        segments = let(
            encode(text, "UTF-32"),
            lambda utf32_bytes: transform(
                find_gaps(sorted_spans), lambda gap: extract_gap_text(utf32_bytes, gap)
            ),
        )
        return when(size(sorted_spans) > 0, array_join(segments, marker)).otherwise(
            text
        )

    span_offsets = transform(
        spans,
        lambda span: struct(span["start"].alias("start"), span["end"].alias("end")),
    )
    return let(sort_array(span_offsets), build_redacted_text)
