"""Helpers for Spark text columns, plus vectorized word tokenization and hashing in NumPy."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct, xxhash64

from lotbook.llm.arrays import (
    sizes_to_offsets,
    flatten_binary,
    splitmix64,
    slice_by_weight,
    concat_ranges,
)

# Per-word arrays use about 30 times the memory of the source text.
SLICE_BYTES = 2**20
# Bytes of text per Arrow batch. The JVM and the Python worker each hold several copies.
BATCH_BYTES = 2**22

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def text_bytes(text: Column | str = "text") -> Column:
    """Encode text as UTF-8, mapping null to empty and invalid bytes to replacement characters."""
    return make_valid_utf8(text_or_empty(text)).cast("binary")


def row_key() -> Column:
    """Return a hash key that distinguishes documents even if ``doc_id`` is null or non-unique."""
    return xxhash64("doc_id", text_or_empty())


def wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``doc`` struct next to its ``row_key`` to avoid column name collisions."""
    return docs.select(row_key().alias("row_key"), struct("*").alias("doc"))


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``target_bytes`` bytes without splitting any text."""
    return slice_by_weight(pc.binary_length(texts).to_numpy(), target_bytes)


class Words:
    """A batch of texts tokenized into words on ASCII whitespace.

    Attributes:
        data: Concatenated bytes of all texts, with A-Z lowercased if ``lower`` is set.
        edges: Start offset of each text in ``data``, followed by the end offset of the last.
        starts, ends: Start and end offsets of each word in ``data``.
        bounds: Index of each text's first word, followed by the total word count.
        counts: Word count of each text.
        text_of: Index of the text containing each word.
        place: Zero-based position of each word within its text.
        left: Number of words from each word to the end of its text, inclusive.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        data, self.edges = flatten_binary(texts)
        self.data = (
            data | (in_range(data, "A", "Z").view(np.uint8) * 32) if lower else data
        )
        is_word_byte = ~((data == ord(" ")) | in_range(data, "\t", "\r"))
        continues_word = np.zeros(len(data) + 1, dtype=bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.edges] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.edges)
        self.counts = np.diff(self.bounds)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)
        self.place = np.arange(len(self.starts)) - np.repeat(
            self.bounds[:-1], self.counts
        )
        self.left = np.repeat(self.counts, self.counts) - self.place

    def chars(self) -> np.ndarray:
        """Return the number of code points in each word."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        word_idx = np.searchsorted(self.starts, continuation_offsets, "right") - 1
        return (
            self.ends - self.starts - np.bincount(word_idx, minlength=len(self.starts))
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed in 8-byte blocks."""
        sizes = self.ends - self.starts
        block_counts = (sizes + 7) >> 3
        block_offsets = concat_ranges(np.zeros_like(block_counts), block_counts) << 3
        remaining_bytes = np.repeat(sizes, block_counts) - block_offsets
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        sliding_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        excess_bits = (np.maximum(8 - remaining_bytes, 0) << 3).view(np.uint64)
        blocks = (
            sliding_view[np.repeat(self.starts, block_counts) + block_offsets]
            << excess_bits
        )
        block_hashes = splitmix64(
            blocks
            + remaining_bytes.view(np.uint64)
            * (splitmix64(np.array([seed])) | np.uint64(1))
        )
        return np.diff(prefix_sums(block_hashes)[sizes_to_offsets(block_counts)])

    def total(
        self, word_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the given words per text, or sum their ``weights`` if provided."""
        return np.bincount(self.text_of[word_idx], weights, len(self.counts)).astype(
            np.int64
        )


class RollingHash:
    """Polynomial rolling hash modulo 2**64 that hashes any word n-gram in constant time."""

    def __init__(self, word_hashes: np.ndarray):
        n_words = len(word_hashes)
        self._sums = prefix_sums(
            word_hashes * np.cumprod(np.full(n_words, _BASE, np.uint64))
        )
        self._rewind = np.cumprod(np.full(n_words, _INVERSE_BASE, np.uint64))

    def of(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Return the hashes of the n-grams of ``length`` words that begin at ``starts``."""
        return (self._sums[starts + length] - self._sums[starts]) * self._rewind[starts]


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between two ASCII characters, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def prefix_sums(hashes: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``hashes`` modulo 2**64, followed by the total."""
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes)))
