"""Test that pre-tokens and token IDs match the reference tokenizers and decoding is lossless."""

import random

import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, pre_tokenizers

from lotbook.llm import bpe
from lotbook.llm.pretokens import SPLIT_PATTERN, word_splitter
from lotbook.llm.queries import MULTILINGUAL_RANKS, vocabulary_file
from tests.llm.brute_force import multilingual_encoding
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents

EDGE_CASE_CHARS = "'''   strevmld\n\t  \x85\x1c1٣é世🙂!՘\U00031350"


def assert_round_trip(spark, texts, vocabulary, encoding, **options):
    encoded_df = bpe.encode(documents(spark, texts), vocabulary, **options)
    rows = collect_sorted_by_id(
        encoded_df.withColumn("decoded", bpe.decode("ids", vocabulary))
    )
    assert [row["ids"] for row in rows] == [
        encoding.encode_ordinary(t or "") for t in texts
    ]
    assert [row["decoded"] for row in rows] == [(text or "").encode() for text in texts]


@given(
    st.lists(
        st.text(EDGE_CASE_CHARS, max_size=12) | st.text(max_size=12),
        min_size=1,
        max_size=6,
    )
)
@settings(deadline=None, max_examples=500)
def test_word_splitter_matches_regex_pre_tokenizer(texts):
    pre_tokenize = pre_tokenizers.Split(
        Regex(SPLIT_PATTERN), "isolated"
    ).pre_tokenize_str
    expected = [[word.encode() for word, _ in pre_tokenize(text)] for text in texts]
    words, counts = word_splitter().split(pa.array(texts, pa.binary()))
    assert words.to_pylist() == sum(expected, [])
    assert counts.tolist() == list(map(len, expected))


def test_token_ids_match_tiktoken(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "It's <|endoftext|> we'll've 1234567",
        " " * 500,
        "ab" * 50_000,
    ]
    texts += [
        "".join(rng.choices(alphabet, k=400))
        for alphabet in (EDGE_CASE_CHARS, "thequickbrown", "世界語")
    ]
    texts.append("many short words " * 30_000)
    vocabulary = bpe.Vocabulary.from_rank_file(vocabulary_file(MULTILINGUAL_RANKS))
    assert_round_trip(
        spark, texts, vocabulary, multilingual_encoding(), block_bytes=200_000
    )


def test_encode_handles_rank_ties_repeated_chars_and_unreachable_tokens(spark):
    tokens = [
        bytes([value]) for value in range(256)
    ] + b"aa ab aaa bab aaaa abab bbb".split()
    ranks = {token: rank for rank, token in enumerate(tokens)}
    toy_encoding = tiktoken.Encoding(
        "toy", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rng = random.Random(1)
    texts = [
        "bbb",
        "bbbb",
        *("".join(rng.choices("aab", k=length)) for length in range(150)),
    ]
    # Repeating one character makes all pairs tie on rank, up to the last pair of the longest short word.
    texts += ["a" * (bpe.SHORT_WORD_BYTES + delta) for delta in (-1, 0, 1)]
    # The dictionary fits the words that occur three times, but not those that occur twice.
    texts += texts[:30] + texts[:12]
    assert_round_trip(
        spark, texts, bpe.Vocabulary(tokens), toy_encoding, dictionary_words=12
    )
    encoded_empty_df = bpe.encode(
        documents(spark, [None, ""], [None, None]), bpe.Vocabulary(tokens)
    )
    assert list(map(tuple, encoded_empty_df.collect())) == [(None, [])] * 2
