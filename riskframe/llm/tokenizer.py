"""Batched byte-level BPE tokenization using a published ranks file."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from riskframe.llm.arrays import (
    pack_binary_array,
    byte_class,
    in_byte_class,
    lengths_to_offsets,
    concat_ranges,
    unpack_binary_array,
    replace_invalid_utf8,
)
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern for the published ranks. BPE merges only apply within a match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# No whitespace character begins with one of these bytes.
NON_WHITESPACE_BYTES = byte_class(rb"[^\x00-\x20\xC2\xE1-\xE3]")


def read_ranks(path: str | None = None) -> bytes:
    """Read a ranks file, defaulting to the multilingual one in the ``TOKENIZER_DIR`` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a file of token ranks, or set TOKENIZER_DIR")
    return (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    ).read_bytes()


class Tokenizer:
    """BPE tokenizer built from ranks data with one base64 token and its id per line.

    The next unused id is the end-of-text token, which no input text can encode to.
    """

    def __init__(self, ranks: bytes):
        ids = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks.splitlines())
        }
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ids, special_tokens={}
        )
        self.end_of_text = max(ids.values()) + 1
        self.dtype = np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")
        self._lengths = np.zeros(self.end_of_text, np.int64)
        self._lengths[list(ids.values())] = list(map(len, ids))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts, each followed by the end-of-text token, and their offsets.

        The pattern always splits before a space followed by non-whitespace. Splitting there first and encoding
        each distinct word once produces the same ids several times faster.
        """
        data, offsets = unpack_binary_array(replace_invalid_utf8(texts))
        is_safe_split = np.zeros(len(data) + 1, bool)
        is_safe_split[:-2] = (data[:-1] == 0x20) & in_byte_class(
            data[1:], NON_WHITESPACE_BYTES
        )
        is_boundary = is_safe_split.copy()
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_binary_array(data, boundaries).dictionary_encode()
        codes = words.indices.to_numpy()
        batchable = np.ones(len(words.dictionary), bool)
        batchable[
            codes[~is_safe_split[boundaries[:-1]] | (np.diff(boundaries) < 2)]
        ] = False
        ids, starts, counts = self._encode_words(words.dictionary, batchable)
        ends = lengths_to_offsets(counts[codes])[np.searchsorted(boundaries, offsets)]
        tokens = np.insert(
            ids[concat_ranges(starts[codes], counts[codes])], ends[1:], self.end_of_text
        )
        return tokens, ends + np.arange(len(ends))

    def _encode_words(
        self, words: pa.Array, batchable: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids of all words, with each word's start offset and token count.

        Words that begin at a safe split point are concatenated and encoded in a single call.
        """
        data, offsets = unpack_binary_array(words.filter(batchable))
        batched_ids = self.encoding.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        unbatched_ids = [
            self.encoding.encode_ordinary(word.decode())
            for word in words.filter(~batchable).to_pylist()
        ]
        batched_counts = np.diff(
            np.searchsorted(lengths_to_offsets(self._lengths[batched_ids]), offsets)
        )
        counts = np.append(
            batched_counts, np.fromiter(map(len, unbatched_ids), np.int64)
        )
        positions = np.argsort(np.argsort(~batchable, kind="stable"), kind="stable")
        return (
            np.concatenate([batched_ids, *unbatched_ids]).astype(self.dtype),
            lengths_to_offsets(counts)[positions],
            counts[positions],
        )
