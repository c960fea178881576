"""Language-independent, document-level statistics for text quality filtering."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from lotbook.llm.arrays import sizes_to_offsets, to_list_array
from lotbook.llm.repetition import SYMBOLS, line_coverage, ngram_coverage
from lotbook.llm.texts import Words, text_bytes, slice_texts

BYTE_CLASSES = {
    "upper_case": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "symbols": SYMBOLS,
    "stops": b".,;:",
    "exclamations": b"!?",
    "line_breaks": b"\n",
}
NGRAM_LENGTHS = (1, 2, 4, 8)
STATISTICS = (
    "log_words",
    "brevity",
    "log_word_length",
    "short_words",
    *BYTE_CLASSES,
    "repeated_lines",
    *(f"repeated_{n}grams" for n in NGRAM_LENGTHS),
)


def text_statistics(text: Column | str = "text") -> Column:
    """Return an array with one finite value per ``STATISTICS`` entry, treating null as empty."""

    @arrow_udf("array<double>")
    def measure_texts(texts: pa.Array) -> pa.Array:
        features = np.concatenate(
            [_compute_statistics(texts[chunk]) for chunk in slice_texts(texts)]
        )
        return to_list_array(
            features.ravel(), np.arange(len(texts) + 1) * len(STATISTICS)
        )

    return measure_texts(text_bytes(text))


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    words = Words(texts)
    word_lengths = words.chars()
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(np.diff(words.edges), 1)
    n_chars = np.maximum(np.diff(sizes_to_offsets(word_lengths)[words.bounds]), 1)
    ngrams = ngram_coverage(words, words.hashes(), word_lengths, NGRAM_LENGTHS)
    ratios = [
        *(count / n_bytes for count in _count_byte_classes(words)),
        line_coverage(texts, words, word_lengths)[1] / n_chars,
        *(covered / n_chars for _, covered in ngrams.values()),
    ]
    return np.column_stack(
        [
            np.log(n_words),
            n_words**-0.5,
            np.log(n_chars / n_words),
            words.total(np.flatnonzero(word_lengths <= 3)) / n_words,
            # The square root spreads out the small ratios that distinguish typical texts.
            *np.sqrt(ratios),
        ]
    )


def _count_byte_classes(words: Words) -> np.ndarray:
    """Return byte counts with one row per ``BYTE_CLASSES`` entry and one column per text."""
    class_lookup = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(BYTE_CLASSES.values(), 1):
        class_lookup[list(class_bytes)] = class_id
    class_ids = np.frombuffer(words.data.tobytes().translate(class_lookup), np.uint8)
    positions = np.flatnonzero(class_ids > 0)
    n_texts = len(words.counts)
    text_idx = np.searchsorted(words.edges, positions, "right") - 1
    flat_idx = (class_ids[positions].astype(np.int64) - 1) * n_texts + text_idx
    return np.bincount(flat_idx, minlength=len(BYTE_CLASSES) * n_texts).reshape(
        -1, n_texts
    )
