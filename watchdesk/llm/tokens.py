"""Tokenize text with a ``tokenizers`` file, at a fraction of the cost of calling the library on each text.

BPE never merges across word boundaries, and words repeat throughout a corpus. Texts are therefore split into
fragments at word boundaries, each distinct fragment is encoded once, and the token IDs are reassembled with Arrow.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from watchdesk.llm.batches import map_texts, utf8_bytes

# Per-worker memory limit for the cache of fragments and their token IDs: about 1.5 million words.
MEMORY_BYTES = 80 << 20
FRAGMENTS_PER_CALL = 128
_MAX_CHUNKS = 100

# Splitting is disabled for any tokenizer that encodes this text differently when it is split into fragments.
_PROBE_TEXT = "It's a test,  isn't it?\n\n They'll pay 1234.50 € (x_y2z) \t for\u00a0 é e\u0301 ΟΔΟΣ 語 🙂 of the \r\nend. "


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def token_ids(
    spark: SparkSession, text: Column, tokenizer_path: str, end_id: int
) -> Column:
    """Encode each text in full as an array of token IDs, adding no special tokens except a trailing ``end_id``."""
    encode = broadcast_encoder(spark, tokenizer_path, end_id)
    return map_texts(text, encode, "array<int>")


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[pa.Array], pa.ListArray]:
    """Return an executor-side function mapping non-null texts to token ID lists. Only the driver reads the file.

    Workers reuse broadcast values across tasks, so the encoder and its fragment cache are reused as well.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def encode(texts: pa.Array) -> pa.ListArray:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = FragmentEncoder(state["definition"], end_id)
        return state["encoder"].encode(texts)

    return encode


class FragmentEncoder:
    """Caching encoder equivalent to encoding whole texts with ``add_special_tokens=False`` and appending ``end_id``."""

    def __init__(self, definition: str, end_id: int) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.end_id = end_id
        self.added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.known = pa.schema(
            {"fragment": pa.large_string(), "ids": pa.large_binary()}
        ).empty_table()
        self.divider, self.divider_id = self._rare_word()
        self.may_cut = True
        self.may_cut = self.encode(pa.array([_PROBE_TEXT])).to_pylist() == [
            [*self._library_ids(_PROBE_TEXT), end_id]
        ]
        self.known = self.known.slice(0, 0)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = utf8_bytes(texts)
        split_offsets = self._cuts(texts, data, text_offsets)
        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
        fragments = pa.Array.from_buffers(
            pa.large_string(), len(split_offsets) - 1, buffers
        ).dictionary_encode()

        id_bytes, id_byte_offsets = utf8_bytes(
            self._ids_of(fragments.dictionary).take(fragments.indices)
        )
        token_offsets = (
            id_byte_offsets[np.searchsorted(split_offsets, text_offsets)] // 4
        )
        ids = np.insert(id_bytes.view(np.int32), token_offsets[1:], self.end_id)
        return pa.ListArray.from_arrays(
            pa.array(token_offsets + np.arange(len(text_offsets)), pa.int32()), ids
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the byte offsets to split at: after a word's last ASCII letter and at the space before a word."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.may_cut and len(data) > 1:
            is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
            # In UTF-8, non-ASCII whitespace starts with the byte C2 or E1 to E3.
            is_visible = (data > 0x20) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
            is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            is_boundary[:-2] |= (data[:-1] == 0x20) & is_visible[1:]
            for token in self.added_tokens:
                for row in np.flatnonzero(
                    pc.match_substring_regex(texts, rf"\Q{token}\E")
                ):
                    is_boundary[text_offsets[row] : text_offsets[row + 1]] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        """Return the token IDs of distinct fragments as bytes, calling the tokenizer only on cache misses."""
        indices = pc.index_in(self.known["fragment"], fragments)
        hits = indices.drop_null().to_numpy()
        cached_ids = self.known["ids"].filter(indices.is_valid())
        misses = np.delete(np.arange(len(fragments)), hits)
        # A fragment is safe to batch only if it cannot merge with a preceding word.
        starts_with_non_letter = pc.match_substring_regex(
            fragments.take(misses), r"^[\x00-\x40\x5B-\x60\x7B-\x7F]"
        )
        is_batchable = (
            starts_with_non_letter.to_numpy(zero_copy_only=False) & self.may_cut
        )
        misses = np.concatenate([misses[is_batchable], misses[~is_batchable]])
        num_batchable = is_batchable.sum()

        uncached = fragments.take(misses)
        ids = [
            self._encode_together(uncached[:num_batchable].to_pylist()),
            self._encode_apart(uncached[num_batchable:].to_pylist()),
        ]
        self._remember(pa.table({"fragment": uncached, "ids": pa.concat_arrays(ids)}))
        return pa.concat_arrays([*cached_ids.chunks, *ids]).take(
            np.argsort(np.concatenate([hits, misses]))
        )

    def _remember(self, entries: pa.Table) -> None:
        self.known = pa.concat_tables([self.known, entries])
        while self.known.nbytes > MEMORY_BYTES:
            # Evict the newer half of the cache, since frequent fragments tend to be seen first.
            self.known = self.known.take(np.arange(len(self.known) // 2))
        if self.known["ids"].num_chunks > _MAX_CHUNKS:
            self.known = self.known.combine_chunks()

    def _encode_together(self, fragments: list[str]) -> pa.Array:
        """Encode fragments in batches delimited by a rare word, as each call costs as much as encoding a word."""
        encoded = [self._encode_apart([])]
        for start in range(0, len(fragments), FRAGMENTS_PER_CALL):
            batch = fragments[start : start + FRAGMENTS_PER_CALL]
            ids = np.frombuffer(
                self._library_ids(self.divider.join([*batch, ""])), np.int32
            )
            delimiter_indices = np.flatnonzero(ids == self.divider_id)
            if len(delimiter_indices) != len(batch):
                encoded.append(self._encode_apart(batch))
                continue
            offsets = 4 * np.append(0, delimiter_indices - np.arange(len(batch)))
            buffers = [
                None,
                pa.py_buffer(offsets),
                pa.py_buffer(ids[ids != self.divider_id]),
            ]
            encoded.append(
                pa.Array.from_buffers(pa.large_binary(), len(batch), buffers)
            )
        return pa.concat_arrays(encoded)

    def _encode_apart(self, fragments: list[str]) -> pa.Array:
        return pa.array(
            [self._library_ids(fragment).tobytes() for fragment in fragments],
            pa.large_binary(),
        )

    def _library_ids(self, text: str) -> array:
        return array(
            "i",
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        )

    def _rare_word(self) -> tuple[str, int]:
        """Return the vocabulary's last short word, with a leading space, and its ID, or ``("", -1)`` if none exists."""
        for token_id in reversed(range(self.tokenizer.get_vocab_size())):
            match = re.fullmatch(
                r" ?([A-Za-z]{1,3})(?:</w>)? ?", self.tokenizer.decode([token_id])
            )
            if match and list(self._library_ids(f" {match[1]}")) == [token_id]:
                return f" {match[1]}", token_id
        return "", -1
