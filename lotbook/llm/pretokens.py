r"""Pre-tokenize text for byte-level BPE and dictionary-encode the resulting words.

Words are the matches of the GPT-2 pre-tokenization pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

The pattern is evaluated on arrays of character classes. Java and Python use different Unicode
versions than the tokenizers, so their regex engines would split recently added letters incorrectly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from lotbook.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_binary,
    to_list_array,
    find_runs,
)
from lotbook.llm.texts import SLICE_BYTES, slice_texts

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
OTHER, LETTER, NUMBER, SPACE = range(4)

# Larger blocks deduplicate better, so a smaller fraction of their words has to be encoded.
BLOCK_BYTES = 32 * 2**20


@dataclass(frozen=True)
class WordBlock:
    """A block of consecutive rows with dictionary-encoded text.

    Attributes:
        doc_ids: The document ID of each row.
        words: The distinct words across all rows, as bytes.
        texts: Each row's text as a list of indices into ``words``.
    """

    doc_ids: pa.Array
    words: pa.Array
    texts: pa.ListArray


@dataclass(frozen=True)
class Pretokenizer:
    """Splits text using code point range starts (``firsts``) and character classes (``kinds``)."""

    firsts: np.ndarray
    kinds: np.ndarray

    def blocks(
        self, batches: Iterator[pa.RecordBatch], block_bytes: int
    ) -> Iterator[WordBlock]:
        """Rebatch rows of ``doc_id`` and UTF-8 ``text`` into blocks of about ``block_bytes``."""
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for row_slice in slice_texts(batch["text"], min(block_bytes, SLICE_BYTES)):
                words, counts = self.split(batch["text"][row_slice])
                # Copy the IDs, because a slice would keep the whole batch in memory.
                doc_ids = pa.concat_arrays([batch["doc_id"][row_slice]])
                buffer.append((doc_ids, words.dictionary_encode(), counts))
                buffered_bytes += batch[row_slice].nbytes
                if buffered_bytes >= block_bytes:
                    yield _flush_to_block(buffer)
                    buffered_bytes = 0
        if buffer:
            yield _flush_to_block(buffer)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened words of all texts and the word count of each text."""
        data, text_offsets = flatten_binary(texts)
        classes = self._classify(data)
        is_text_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_text_boundary[text_offsets] = True
        is_word_start = is_text_boundary.copy()
        is_word_start[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word. A plain space becomes its prefix.
        last_spaces = np.flatnonzero(
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_text_boundary[1:-1]
        )
        is_word_start[last_spaces + 1] = data[last_spaces] != ord(" ")
        while (is_continuation := data[last_spaces] & 0xC0 == 0x80).any():
            last_spaces -= is_continuation
        is_word_start[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(contraction[1:], 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
                False,
                True,
            )

        word_offsets = np.flatnonzero(is_word_start)
        return to_binary_array(data, word_offsets), np.diff(
            np.searchsorted(word_offsets, text_offsets)
        )

    def _classify(self, data: np.ndarray) -> np.ndarray:
        """Return the character class for each byte of UTF-8 data."""
        classes = np.frombuffer(
            bytearray(data).translate(self._kinds_of(np.arange(256))), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = np.repeat(
            self._kinds_of(code_points),
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return classes

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        return self.kinds[np.searchsorted(self.firsts, code_points, "right") - 1]


def _flush_to_block(
    buffer: list[tuple[pa.Array, pa.DictionaryArray, np.ndarray]],
) -> WordBlock:
    """Drain a buffer of separately encoded chunks into one block and release their memory."""
    merged = pa.concat_arrays(
        [words.dictionary for _, words, _ in buffer]
    ).dictionary_encode()
    doc_ids = pa.concat_arrays([ids for ids, _, _ in buffer])
    offsets = sizes_to_offsets(np.concatenate([counts for _, _, counts in buffer]))
    word_indices = np.empty(offsets[-1], np.int32)
    index_map = merged.indices.to_numpy()
    end = offsets[-1]
    while buffer:
        _, words, _ = buffer.pop()
        index_map, chunk_map = np.split(
            index_map, [len(index_map) - len(words.dictionary)]
        )
        word_indices[end - len(words) : end] = chunk_map[words.indices.to_numpy()]
        end -= len(words)
    pa.default_memory_pool().release_unused()
    return WordBlock(doc_ids, merged.dictionary, to_list_array(word_indices, offsets))


@cache
def word_splitter() -> Pretokenizer:
    """Build a pre-tokenizer from the installed tiktoken's letter, number and whitespace classes."""
    characters = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    classes = np.full(0x110000, OTHER, np.uint8)
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        # A tiktoken encoding drops any text that does not match its pattern.
        class_filter = tiktoken.Encoding(
            "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched_chars = bytes(class_filter.encode_ordinary(characters)).decode()
        classes[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = char_class
    range_starts, _ = find_runs(classes)
    return Pretokenizer(range_starts, classes[range_starts])
