"""Tests that fragment encoding matches the tokenizers library and that token IDs round-trip through token files."""

from __future__ import annotations

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_RECORDS, corpus, make_records, prose, make_record
from tests.support import assert_same_rows, executed_plan, rows
from watchdesk.llm import queries, tokens
from watchdesk.llm.token_files import (
    Layout,
    read_token_range,
    read_tokens,
    with_start_offsets,
    write_tokens,
)
from watchdesk.llm.tokens import FragmentEncoder, resolve_tokenizer_path

EDGE_CASE_FRAGMENTS = [
    *"ab'sAΣéİ \n\t\r\x1c\x7f.,1²語😀\u0301\xa0\x85\u2003\u3000\u1680",
    "'ll",
    "  ",
    "<|endoftext|>",
]


def reference_token_ids(
    tokenizer: Tokenizer, text: str | None, eos_id: int
) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]


@pytest.fixture(
    scope="module", params=[queries.PACKING_TOKENIZER, queries.EXPORT_TOKENIZER]
)
def encoder(request) -> FragmentEncoder:
    return FragmentEncoder(
        Path(resolve_tokenizer_path(request.param)).read_text(encoding="utf-8"), 7
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(max_size=20)
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_fragment_encoding_matches_whole_text_encoding(encoder, texts):
    assert encoder.may_cut
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(encoder.tokenizer, text, 7) for text in texts
    ]


def test_cache_eviction_bounds_memory_and_preserves_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 20_000)
    for text in map(prose, range(30)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            reference_token_ids(encoder.tokenizer, text, 7)
        ]
        assert encoder.known.nbytes <= 20_000


def test_encodes_whole_texts_when_tokenizer_does_not_support_splitting():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoded = FragmentEncoder(tokenizer.to_str(), 7).encode(pa.array([prose(0), ""]))
    assert encoded.to_pylist() == [reference_token_ids(tokenizer, prose(0), 7), [7]]


def test_export_report_matches_reference_in_doc_id_order(spark, folder_of):
    records = make_records(map(prose, range(100))) + EDGE_CASE_RECORDS
    sorted_records = sorted(
        records, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.EXPORT_TOKENIZER))
    encoded = [
        reference_token_ids(tokenizer, text, 1) for _, text, *_ in sorted_records
    ]
    expected = [
        (row[0], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, ids, start in zip(
            sorted_records, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    assert_same_rows(
        queries.export_tokens(spark, folder_of(records)).collect(), expected
    )


@pytest.mark.parametrize(
    "choice, encoding",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_use_requested_layout_and_support_pushdown_and_column_pruning(
    spark, tmp_path, choice, encoding
):
    texts = list(map(prose, range(600)))
    output_dir = str(tmp_path / "tokens")
    tokenizer_path = resolve_tokenizer_path(queries.EXPORT_TOKENIZER)
    layout = Layout(choice, row_group_bytes=16_000, page_bytes=4_000)
    write_tokens(
        corpus(spark, make_records(texts)),
        output_dir,
        tokenizer_path,
        1,
        layout,
        files=3,
    )

    files = [
        pq.ParquetFile(file) for file in sorted(Path(output_dir).glob("*.parquet"))
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encoded = [reference_token_ids(tokenizer, text, 1) for text in texts]
    assert [ids for file in files for ids in file.read()["ids"].to_pylist()] == encoded
    assert len(files) == 3 and all(file.num_row_groups > 1 for file in files)
    doc_id_metadata, _, ids_metadata = (
        files[0].metadata.row_group(0).column(i) for i in range(3)
    )
    assert encoding in ids_metadata.encodings and ids_metadata.has_offset_index
    assert (
        "DELTA_BINARY_PACKED" in doc_id_metadata.encodings
        and doc_id_metadata.has_column_index
    )

    single_doc_df = read_tokens(spark, output_dir).filter("doc_id = 321").select("ids")
    assert rows(single_doc_df) == [
        (encoded[321],)
    ] and "EqualTo(doc_id,321)" in executed_plan(single_doc_df)
    offsets_df = with_start_offsets(read_tokens(spark, output_dir)).select(
        "doc_id", "start"
    )
    assert rows(offsets_df) == list(
        zip(range(600), accumulate(map(len, encoded), initial=0))
    )
    assert "ids" not in executed_plan(offsets_df)


def test_token_range_matches_slice_of_all_token_ids(spark, tmp_path):
    records = [
        make_record(None, prose("no id")),
        *make_records(map(prose, range(60))),
        *[make_record(60, None)] * 2,
    ]
    tokenizer_path = resolve_tokenizer_path(queries.EXPORT_TOKENIZER)
    output_dir = str(tmp_path / "tokens")
    write_tokens(corpus(spark, records), output_dir, tokenizer_path, 1, files=3)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    all_token_ids = [
        token_id
        for _, text, *_ in records
        for token_id in reference_token_ids(tokenizer, text, 1)
    ]

    for start, end in [
        (5, 5),
        (0, 3),
        (7, 900),
        (len(all_token_ids) - 1, 10**12),
        (3000, 9000),
    ]:
        range_df = read_token_range(spark, output_dir, start, end)
        indexed_tokens = [
            pair
            for offset, ids in rows(range_df, "start", "ids")
            for pair in enumerate(ids, offset)
        ]
        assert indexed_tokens == list(enumerate(all_token_ids))[start:end]
    assert "GreaterThanOrEqual(doc_id" in executed_plan(range_df)


@pytest.mark.parametrize("doc_id", [7, None])
def test_documents_with_same_id_are_balanced_across_files_in_order(
    spark, tmp_path, doc_id
):
    texts = list(map(prose, range(200)))
    output_dir = str(tmp_path / "tokens")
    tokenizer_path = resolve_tokenizer_path(queries.EXPORT_TOKENIZER)
    write_tokens(
        corpus(spark, [make_record(doc_id, text) for text in texts]),
        output_dir,
        tokenizer_path,
        1,
        files=4,
    )

    tokens_df = read_tokens(spark, output_dir)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert (
        max(count for _, count in tokens_df.groupBy("file").count().collect())
        < len(texts) / 3
    )
    encoded = [reference_token_ids(tokenizer, text, 1) for text in sorted(texts)]
    assert rows(with_start_offsets(tokens_df), "start", "ids") == list(
        zip(accumulate(map(len, encoded), initial=0), encoded)
    )
