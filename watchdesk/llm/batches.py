"""Helpers for processing Arrow batches of text in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Slice batches by byte size: memory usage scales with the bytes processed at once, not the batch's row count.
SLICE_BYTES = 4 << 20


def map_texts(
    text: Column, func: Callable[[pa.Array], object], result_type: str
) -> Column:
    """Apply ``func`` to slices of a few megabytes, treating nulls as empty. It must return one value per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_slice(texts: pa.Array) -> pa.Array:
        result = pa.array(func(texts), arrow_type)
        # Arrow's memory pool retains freed pages, and Python workers are reused across tasks.
        pa.default_memory_pool().release_unused()
        return result

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            list(map(process_slice, _iter_slices(texts))), arrow_type
        ).combine_chunks()

    return arrow_udf(process_batch, spark_type)(coalesce(text, lit("")))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of each text's start and the last text's end."""
    binary_texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_texts) + 1, binary_texts.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    slice_starts = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES, prepend=-1))
    return (texts[start:end] for start, end in pairwise([*slice_starts, len(texts)]))
