"""Tokenization with the ``tokenizers`` library, cached so that each distinct word is encoded only once."""

import json
import os
import zlib
from itertools import chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from leadflow.llm.arrays import (
    find_sorted,
    from_binary,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    to_binary,
)
from leadflow.llm.text import (
    hash_slices,
    is_letter,
    is_not_alphanumeric,
    is_space,
    text_chunk_slices,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Larger chunks contain fewer distinct words per byte.
ENCODING_PORTION_BYTES = 5 * 2**19
# The word cache is reset when it exceeds this size, which fits over a million words.
REMEMBERED_BYTES = 2**26
_CALL_BYTES = 2**11
# Latin, Greek or Cyrillic letters with an optional leading space, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD = r"\A ?[^\PL\x{500}-\x{10FFFF}]+\z"
# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_HIDDEN_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = np.arange(256, dtype="<u2")
_BYTE_SYMBOLS[_HIDDEN_BYTES] = 256 + np.arange(len(_HIDDEN_BYTES))
_NUL_SYMBOL = chr(_BYTE_SYMBOLS[0])


class Vocabulary:
    """A tokenizer definition broadcast to the executors, plus the end-of-document token id.

    Args:
        path: Path to a ``tokenizers`` JSON file. Defaults to the byte-level BPE in ``TOKENIZER_DIR``.
    """

    def __init__(self, spark: SparkSession, end_id: int, path: str | None = None):
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self.end_id = end_id
        self._shared = spark.sparkContext.broadcast(
            {"definition": file.read_text(encoding="utf-8")}
        )

    def encoder(self) -> "Encoder":
        """Return this worker process's encoder, stored on the broadcast value so later tasks reuse its word cache."""
        shared = self._shared.value
        if "encoder" not in shared:
            shared["encoder"] = Encoder(shared["definition"], self.end_id)
        return shared["encoder"]


class _WordCache:
    """Token ids per word, cached in flat arrays. Hash lookups also compare the word, so collisions are safe."""

    def __init__(self):
        self.ids = np.empty(0, np.int32)
        self.offsets = np.zeros(1, np.int32)
        self._words = pa.array([], pa.binary())
        self._hashes = np.empty(0, np.uint64)
        self._entries = np.empty(0, np.int32)

    @property
    def nbytes(self) -> int:
        return sum(array.nbytes for array in vars(self).values())

    def find(self, words: pa.BinaryArray) -> np.ndarray:
        """Return each word's index into ``offsets``, or -1 on a cache miss."""
        order, hashes = self._by_hash(words)
        hits, positions = find_sorted(self._hashes, hashes)
        hits = order[hits]
        candidates = self._entries[positions]
        is_match = pc.equal(words.take(hits), self._words.take(candidates)).to_numpy(
            False
        )
        entries = np.full(len(words), -1)
        entries[hits[is_match]] = candidates[is_match]
        return entries

    def add(
        self, words: pa.BinaryArray, ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Add new words to the cache and return their entry indices."""
        entries, (order, hashes) = len(self._words) + np.arange(
            len(words)
        ), self._by_hash(words)
        positions = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, positions, hashes)
        self._entries = np.insert(self._entries, positions, entries[order])
        self._words = pa.concat_arrays(
            [self._words, words], memory_pool=pa.system_memory_pool()
        )
        self.offsets = np.concatenate(
            [self.offsets, len(self.ids) + np.cumsum(lengths, dtype=np.int32)]
        )
        self.ids = np.concatenate([self.ids, ids])
        return entries

    @staticmethod
    def _by_hash(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = from_binary(words, np.uint8)
        hashes = hash_slices(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        return order, hashes[order]


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, followed by ``end_id``.

    Byte-level BPE never merges across certain boundaries, such as the end of a word. Texts are split
    at these boundaries and only uncached words are tokenized. Other tokenizers receive whole texts.
    """

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._by_word = _supports_per_word_encoding(json.loads(definition))
        self._known = _WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids and the offset of each text."""
        data, text_offsets = from_binary(texts, np.uint8)
        is_boundary = (
            _word_boundaries(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary(data, word_offsets).dictionary_encode()

        entries = self._entries(words.dictionary)
        word_idx = words.indices.to_numpy()
        starts = self._known.offsets[entries]
        lengths = (self._known.offsets[entries + 1] - starts).take(word_idx)
        ids = self._known.ids.take(concat_ranges(starts.take(word_idx), lengths))
        offsets = lengths_to_offsets(lengths)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _entries(self, distinct_words: pa.BinaryArray) -> np.ndarray:
        """Return the cache entry index of each word, encoding and caching any misses."""
        if self._known.nbytes > REMEMBERED_BYTES:
            self._known = _WordCache()
        entries = self._known.find(distinct_words)
        miss_idx = np.flatnonzero(entries < 0)
        texts = distinct_words.view(pa.string())
        is_plain = (
            pc.match_substring_regex(texts.take(miss_idx), _PLAIN_WORD).to_numpy(False)
            & self._by_word
        )
        plain_idx = miss_idx[is_plain]
        other_idx = miss_idx[~is_plain]
        encoded = zip(
            self._merge_only(texts.take(plain_idx)),
            self._split_and_merge(texts.take(other_idx)),
        )
        miss_idx = np.concatenate([plain_idx, other_idx])
        entries[miss_idx] = self._known.add(
            distinct_words.take(miss_idx), *map(np.concatenate, encoded)
        )
        return entries

    def _split_and_merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode arbitrary words with the full tokenizer pipeline, returning ids and per-word token counts."""
        ids, lengths = [], np.zeros(len(words), np.int64)
        for chunk in text_chunk_slices(words, _CALL_BYTES):
            chunk_words = words[chunk].to_pylist()
            encoding = self._tokenizer.encode(
                chunk_words, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths[chunk] = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(chunk_words)
            )
        return np.array(ids, np.int32), lengths

    def _merge_only(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words with only the BPE model, returning ids and per-word token counts.

        Words are NUL-terminated so that many can be encoded in one call.
        """
        data, offsets = from_binary(words, np.uint8)
        symbols = (
            _BYTE_SYMBOLS[np.insert(data, offsets[1:], 0)].tobytes().decode("utf-16-le")
        )
        offsets = offsets + np.arange(len(offsets))
        inputs = (
            symbols[offsets[chunk.start] : offsets[chunk.stop]]
            for chunk in chunk_slices(np.diff(offsets), _CALL_BYTES)
        )
        tokens = chain.from_iterable(map(self._tokenizer.model.tokenize, inputs))
        ids = np.fromiter(map(attrgetter("id"), tokens), np.int32)
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id(_NUL_SYMBOL))
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of the token ids, serialized as little-endian uint32."""
    return zlib.crc32(ids.astype("<u4"))


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the boundaries that no byte-level token can span.

    Boundaries occur at the start of whitespace, between a single newline and a letter, and between a
    letter and a symbol other than the special-token delimiters ``<``, ``|`` and ``>``.
    """
    space, letter = is_space(data), is_letter(data)
    # Non-ASCII whitespace has one of these as its second-to-last byte. Never split after such a character.
    maybe_unicode_space = np.zeros(len(data), bool)
    maybe_unicode_space[1:] = (data[1:] > 127) & np.any(
        [data[:-1] == byte for byte in (0x80, 0x81, 0x9A, 0xC2)], axis=0
    )
    separator = (
        is_not_alphanumeric(data)
        & (data != ord("<"))
        & (data != ord("|"))
        & (data != ord(">"))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        space[1:] & ~(space | maybe_unicode_space)[:-1] | separator[1:] & letter[:-1]
    )
    is_boundary[1:-1] |= is_boundary[:-2] & (data[:-1] == ord("\n")) & letter[1:]
    return is_boundary


def _supports_per_word_encoding(definition: dict) -> bool:
    """Return whether this is a standard byte-level BPE with no added token that is a word or spans a boundary."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or model.get("type") != "BPE"
        or definition["normalizer"]
    ):
        return False
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_token_conflicts = (
        token["lstrip"]
        or token["rstrip"]
        or token["content"].strip().isalpha()
        or _word_boundaries(
            np.frombuffer(f"a{token['content']}.".encode(), np.uint8)
        ).any()
        for token in definition["added_tokens"]
    )
    return (
        pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and [token for token in model["vocab"] if _NUL_SYMBOL in token] == [_NUL_SYMBOL]
        and not any(added_token_conflicts)
    )
