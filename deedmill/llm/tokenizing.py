"""Fast bulk tokenization that encodes each distinct word once and caches the result."""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from deedmill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
)

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 2**26
_CACHE_ENTRY_BYTES = 110
_WORDS_PER_CALL = 128
# Bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where byte-level pre-tokenization is guaranteed to split.

    It splits before a space followed by non-whitespace, before a newline that follows visible
    ASCII, and before a period or comma that follows an ASCII letter or digit.
    """
    is_split = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_split[spaces] = ~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]
    # The lookahead is invalid at a text's last byte, because the next byte belongs to another text.
    is_split[offsets - 1] = False
    before_newlines = np.flatnonzero(data[1:] == ord("\n"))
    is_split[before_newlines + 1] = (data[before_newlines] > 0x20) & (
        data[before_newlines] < 0x7F
    )
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_split[before_punctuation + 1] = _IS_ALPHANUMERIC[data[before_punctuation]]
    return is_split


def _to_python_objects(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert Arrow values to Python objects, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


class TokenEncoder:
    """Encodes texts with the ``tokenizers`` file at ``path``, without adding special tokens.

    A plain byte-level tokenizer is applied word by word, with a size-limited cache. Any other
    tokenizer is applied to whole texts. The tokenizer is loaded lazily on first use.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._by_word = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and config["normalizer"] is None
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or re.search(r"[\s.,]", token["content"])
                for token in config["added_tokens"]
            )
        )
        self._tokenizer = self._token_bytes = None
        self._remembered = {}
        self._room = _MAX_CACHE_BYTES

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A byte-level token has one character per byte.
        byte_lengths = {
            id_: len(token) for token, id_ in self._tokenizer.get_vocab().items()
        }
        for id_, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[id_] = len(token.content.encode())
        self._token_bytes = np.zeros(max(byte_lengths) + 1, np.int64)
        self._token_bytes[list(byte_lengths)] = list(byte_lengths.values())

    def _encode_whole(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            np.array(encoded.ids, TOKEN_ID_DTYPE)
            for text in _to_python_objects(texts.cast(pa.large_string()))
            for encoded in self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
        ]
        return np.concatenate(ids_per_text), lengths_to_offsets(
            np.fromiter(map(len, ids_per_text), np.int64)
        )

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, batching words across safe split points."""
        data, offsets = flatten_bytes(words)
        is_batch_start = ~_find_safe_split_points(data, offsets)[offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(to_binary_array(data, offsets[is_batch_start]))
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return to_binary_array(ids, id_offsets * TOKEN_ID_DTYPE.itemsize)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        keys = _to_python_objects(words)
        word_ids = np.fromiter(map(self._remembered.get, keys), object, len(keys))
        if len(cache_misses := np.flatnonzero(~word_ids.astype(bool))):
            new_words = words.take(cache_misses)
            encoded = self._encode_new(new_words)
            word_ids[cache_misses] = _to_python_objects(encoded)
            if (
                n_bytes := _CACHE_ENTRY_BYTES * len(new_words)
                + new_words.nbytes
                + encoded.nbytes
            ) <= self._room:
                self._room -= n_bytes
                self._remembered.update(
                    zip(keys[cache_misses], word_ids[cache_misses], strict=True)
                )
        return pa.array(word_ids, pa.large_binary())

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of one or more ``texts`` and the per-text offsets."""
        if self._tokenizer is None:
            self._load()
        if not self._by_word:
            return self._encode_whole(texts)

        data, text_offsets = flatten_bytes(texts)
        is_split = _find_safe_split_points(data, text_offsets)
        is_split[text_offsets] = True
        split_points = np.flatnonzero(is_split)
        words = to_binary_array(data, split_points).dictionary_encode()
        id_bytes, id_offsets = flatten_bytes(self._encode_words(words.dictionary))
        id_offsets = id_offsets // TOKEN_ID_DTYPE.itemsize
        word_indices = words.indices.to_numpy()
        lengths = np.diff(id_offsets)[word_indices]
        ids = id_bytes.view(TOKEN_ID_DTYPE)[
            concat_ranges(id_offsets[word_indices], lengths)
        ]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(split_points, text_offsets)],
        )
