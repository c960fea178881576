"""Test that sequence packing includes every token exactly once with near-minimal padding."""

import random
from collections import Counter
from itertools import product

import numpy as np
import psutil
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lotbook.llm.cutting_stock import find_best_pattern, plan_cuts
from lotbook.llm.packing import (
    _encode_words,
    _token_byte_lengths,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from lotbook.llm.queries import PACKING_TOKENIZER, vocabulary_file
from tests.llm.brute_force import document_ids
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words


def validate_and_count_bins(demand, capacity):
    """Build a plan, assert that it meets demand exactly within capacity, and return its bin count."""
    plan = plan_cuts(demand, capacity)
    packed_counts = Counter()
    for items, bins in plan:
        assert sum(size * count for size, count in items.items()) <= capacity
        packed_counts.update({size: count * bins for size, count in items.items()})
    assert packed_counts == demand
    return sum(pattern.bins for pattern in plan)


@pytest.mark.parametrize("seed", range(5))
def test_pricing_finds_optimal_pattern(seed):
    sizes = np.array([11, 7, 4, 3])
    prices = np.random.default_rng(seed).uniform(-0.2, 1, 4) * sizes
    optimum = max(
        prices @ counts
        for counts in product(range(8), repeat=4)
        if sizes @ counts <= 23
    )
    pattern, value = find_best_pattern(sizes, prices, 23)
    assert sizes @ pattern <= 23
    assert (value, prices @ pattern) == pytest.approx((optimum, optimum))


def test_plan_beats_first_fit_decreasing_on_its_worst_case():
    """First-fit decreasing needs 11,000 bins for this input, while the optimum is 9,000."""
    assert (
        validate_and_count_bins({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100) <= 9002
    )


@pytest.mark.parametrize("items", [30, 10**4, 10**11])
def test_bin_count_is_near_lower_bound_at_any_scale(items):
    weights = np.exp(-np.arange(256) / 70)
    counts = (
        np.random.default_rng(0).multinomial(items, weights / weights.sum()).tolist()
    )
    demand = {size: count for size, count in enumerate(counts, 1) if count}
    lower_bound = sum(size * count for size, count in demand.items()) / 256
    assert validate_and_count_bins(demand, 256) <= 1.002 * lower_bound + 2


def test_sequences_contain_every_token_exactly_once(spark):
    rng, seq_length = random.Random(0), 301
    texts = [" ".join(random_words(n, rng.randrange(150))) for n in range(150)] + [
        "same"
    ] * 80
    texts += [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        " a" * (seq_length - 1),
        " a" * seq_length,
        "long " * 20_000,
    ]
    pieces_df = tokenize_into_pieces(
        documents(spark, texts), vocabulary_file(PACKING_TOKENIZER), seq_length
    )
    packed_df = pack_pieces(pieces_df.withColumn("rank", pieces_df.start), seq_length)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, seq_length, 7).collect()
    }

    restored = [[] for _ in texts]
    for piece in packed_df.sort("start").collect():
        assert piece.start == len(restored[piece.doc_id]) == piece["rank"]
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        restored[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert restored == list(map(document_ids, texts))
    assert sorted(sequences) == list(range(len(sequences)))
    total_tokens = sum(row.n_tokens for row in sequences.values())
    assert sum(map(len, restored)) == total_tokens > 0.98 * seq_length * len(sequences)
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else seq_length - row.n_tokens
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * padding


def test_packs_duplicate_rows_separately_and_rejects_oversized_pieces(spark):
    pieces_df = spark.createDataFrame(
        [(None, 4, "old")] * 4, "id long, length long, offset string"
    )
    positions = pack_pieces(pieces_df, 8).select("sequence_id", "offset").collect()
    assert sorted(positions) == [(0, 0), (0, 4), (1, 0), (1, 4)]
    with pytest.raises(ValueError, match="4 pieces"):
        pack_pieces(pieces_df, 3)


def test_encode_words_does_not_leak_memory_across_blocks():
    tokenizer_json = vocabulary_file(PACKING_TOKENIZER).read_text(encoding="utf-8")
    token_lengths = _token_byte_lengths(Tokenizer.from_str(tokenizer_json))
    rng = random.Random(0)
    words = pa.array([bytes(rng.choices(b"abcdefgh", k=200)) for _ in range(3000)])
    rss_samples = []
    for _ in range(8):
        _encode_words(words, tokenizer_json, token_lengths)
        rss_samples.append(psutil.Process().memory_info().rss)
    assert rss_samples[-1] - rss_samples[1] < 40 * 2**20
