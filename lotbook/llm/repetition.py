"""Quality filters based on the fraction of a text covered by duplicate n-grams and lines.

Each text is evaluated independently, so no shuffle is needed.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from lotbook.llm.arrays import sizes_to_offsets, is_duplicated, splitmix64
from lotbook.llm.texts import BATCH_BYTES, RollingHash, Words, text_bytes, slice_texts
from lotbook.session import limit_arrow_batches

# Characters typical of markup and decorative formatting.
SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for rejecting short or repetitive text.

    The rules follow Rae et al., "Scaling Language Models" (2021). The n-gram thresholds are tripled
    because coverage here includes first occurrences, and a short text may repeat one sentence.

    Attributes:
        min_words: Minimum word count to pass the base rules.
        window: Length in words of the duplicate n-grams counted by the base rules.
        max_repeat_percent: Maximum percentage of words covered by those n-grams.
        max_line_share: Maximum fraction of word characters in duplicates of earlier lines.
        max_ngram_shares: Maximum fraction of word characters in duplicate n-grams, keyed by n.
    """

    min_words: int = 20
    window: int = 8
    max_repeat_percent: int = 30
    max_line_share: float = 0.2
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.45, 6: 0.42, 7: 0.39, 8: 0.36, 9: 0.33, 10: 0.30}
    )


def repetition_report(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Evaluate the repetition rules on each ``text``. Null text counts as empty and is rejected.

    Returns:
        One row per input row, including duplicate rows and null IDs: ``doc_id``, ``n_words``,
        ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and
        ``kept``, then ``dup_line_share`` and a ``dup_<n>gram_share`` for each configured n.
        A value equal to its threshold passes.
    """
    limit_arrow_batches(docs.sparkSession, BATCH_BYTES)
    return docs.select("doc_id", _repetition_metrics(rules).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that :func:`repetition_report` marks as ``kept``, preserving all columns."""
    limit_arrow_batches(docs.sparkSession, BATCH_BYTES)
    return docs.filter(_repetition_metrics(rules)["kept"])


def ngram_coverage(
    words: Words,
    hashes: np.ndarray,
    word_lengths: np.ndarray,
    ngram_sizes: Collection[int],
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Count the words and characters covered by n-grams repeated within each text, keyed by n."""
    rolling_hash = RollingHash(hashes)
    char_offsets = sizes_to_offsets(word_lengths)
    salts = splitmix64(np.arange(len(words.counts)))
    starts, coverage = np.arange(len(hashes)), {}
    for n in sorted(ngram_sizes):
        # An n-gram can be a duplicate only if its shorter prefix is.
        starts = starts[words.left[starts] >= n]
        starts = starts[
            is_duplicated(rolling_hash.of(starts, n) + salts[words.text_of[starts]])
        ]
        ends = starts + np.minimum(n, np.diff(starts, append=len(hashes)))
        covered_chars = char_offsets[ends] - char_offsets[starts]
        coverage[n] = words.total(starts, ends - starts), words.total(
            starts, covered_chars
        )
    return coverage


def line_coverage(
    texts: pa.Array, words: Words, word_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank duplicates of earlier lines, and their word characters."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()
    # Every line except the last in each text is followed by a newline.
    line_starts = (
        sizes_to_offsets(pc.binary_length(lines).to_numpy() + 1)[:-1] - text_indices
    )
    word_offsets = np.append(
        np.searchsorted(words.starts, line_starts), len(word_lengths)
    )
    line_codes = lines.dictionary_encode().indices.to_numpy()
    is_dup_line = np.diff(word_offsets) > 0
    is_dup_line[
        np.unique(text_indices * len(lines) + line_codes, return_index=True)[1]
    ] = False
    line_chars = np.diff(sizes_to_offsets(word_lengths)[word_offsets])
    dup_word_offsets = word_offsets[:-1][is_dup_line]
    return words.total(dup_word_offsets), words.total(
        dup_word_offsets, line_chars[is_dup_line]
    )


def _repetition_metrics(rules: RepetitionRules) -> Column:
    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, dup_line_share double"
    ) + "".join(f", dup_{n}gram_share double" for n in rules.max_ngram_shares)

    @arrow_udf(schema)
    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _evaluate_repetition(texts[row_slice], rules)
                for row_slice in slice_texts(texts)
            ]
        )

    return compute_metrics(text_bytes())


def _evaluate_repetition(texts: pa.Array, rules: RepetitionRules) -> pa.StructArray:
    words = Words(texts)
    word_lengths = words.chars()
    word_chars = np.diff(sizes_to_offsets(word_lengths)[words.bounds])
    coverage = ngram_coverage(
        words, words.hashes(), word_lengths, {rules.window, *rules.max_ngram_shares}
    )
    n_repeat_words, _ = coverage[rules.window]
    n_dup_lines, dup_line_chars = line_coverage(texts, words, word_lengths)
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
    )

    base_failed = words.counts < rules.min_words
    base_failed |= 100 * n_repeat_words > rules.max_repeat_percent * words.counts
    share_checks = {"dup_line_share": (dup_line_chars, rules.max_line_share)}
    for n, threshold in rules.max_ngram_shares.items():
        share_checks[f"dup_{n}gram_share"] = coverage[n][1], threshold
    passes_rules, shares = ~base_failed, {}
    for name, (covered_chars, threshold) in share_checks.items():
        shares[name] = covered_chars / np.maximum(word_chars, 1)
        passes_rules &= shares[name] <= threshold
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.edges)),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": passes_rules,
    }
    return pa.record_batch(metrics | shares).to_struct_array()
