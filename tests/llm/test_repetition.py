"""Test that repetition metrics match brute force and the filter applies its thresholds."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lotbook.llm.repetition import drop_repetitive, repetition_report
from lotbook.llm.texts import Words
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_words,
)

PASSAGE = random_words(1, 15)
EXPECTED_PASS_BY_TEXT = {
    " ".join(random_words(2, 20)): True,
    " ".join(random_words(2, 19)): False,
    " ".join(PASSAGE + random_words(3, 70, 10**9) + PASSAGE): True,
    " ".join(PASSAGE + random_words(3, 69, 10**9) + PASSAGE): False,
    # Repeated short lines and six-word phrases produce no duplicate 8-grams.
    "".join(f"{word}\nclick here\n" for word in random_words(4, 30)): False,
    " buy it now at low prices ".join(random_words(5, 30)): False,
}


@given(st.lists(st.text("ab\x00é🙂 \n", max_size=40), min_size=1, max_size=5))
@settings(deadline=None)
def test_word_hashes_match_only_for_equal_words(texts):
    words = Words(pa.array([b"sliced off", *map(str.encode, texts)])[1:])
    expected = [word for text in texts for word in brute_force.words_of(text)]
    assert words.chars().tolist() == list(map(len, expected))
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_repetition_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EXPECTED_PASS_BY_TEXT,
        "a\n\n \na\na \na\r\n \na",
        "#a* $%&|<> b\n#a* $%&|<> b",
    ]
    texts += [
        " ".join(random_words(n, 40 * n, 2 + n % 3)).replace("0 w1 ", "\n")
        for n in range(20)
    ]
    texts.append(" ".join(random_words(0, 100_000, 10**12) + PASSAGE * 2))
    for text, row in zip(
        texts,
        collect_sorted_by_id(repetition_report(documents(spark, texts))),
        strict=True,
    ):
        expected = brute_force.compute_repetition_stats(text)
        assert {name: row[name] for name in expected} == expected
        assert not (row["kept"] and row["base_failed"])


def test_drops_rejected_rows_and_leaves_others_unchanged(spark):
    texts = [*EXPECTED_PASS_BY_TEXT, *EXPECTED_PASS_BY_TEXT, *EDGE_CASE_TEXTS]
    docs_df = documents(spark, texts, [None] * len(texts))
    filtered_df = drop_repetitive(docs_df)
    assert filtered_df.schema == docs_df.schema
    assert sorted(row.text for row in filtered_df.collect()) == sorted(
        filter(EXPECTED_PASS_BY_TEXT.get, texts)
    )
