"""Test that the filtered license join finds the same blocks as a brute-force scan."""

import random
import re

from lotbook.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from lotbook.llm.licenses import find_matching_blocks, scan_licenses, stride
from tests.llm.brute_force import ASCII_LOWER, sliding_windows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_words,
)

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Released UNDER the\nMIT-License; under the mit license": "mit",
    "Licensed under CC BY-NC 4.0. Apache License, Version 2.0": "apache-2,cc-by-nc",
    "Licensed under CC BY 4.0.": "cc-by",
    "licensed under the GNU General Public License, version 3": "gpl",
    "the GNU Lesser General Public License. All rights reserved.": "all-rights-reserved,lgpl",
    TEMPLATES[2].text.replace("hereby", "\n * "): "mit",
    "under the MİT license, cc by ncé, apache license version 20, cc by": "",
}


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def test_find_matching_blocks_matches_brute_force(spark):
    rng = random.Random(0)
    templates = [
        LicenseTemplate(f"t{n}", "", " ".join(random_words(n, n, 30)))
        for n in (1, 5, 8, 9, 14, 20)
    ]
    texts = [
        " ".join(random_words(rng.random(), rng.randrange(90), 40)) for _ in range(80)
    ] + EDGE_CASE_TEXTS
    expected = []
    for doc_id, words in enumerate(map(words_of, texts)):
        for template_id, template in enumerate(templates):
            template_words = set(words_of(template.text))
            step = stride(template)
            for start in range(0, max(len(words) - step, 1), step):
                overlap = len(
                    template_words.intersection(words[start : start + 2 * step])
                )
                if 10 * overlap >= 6 * len(template_words):
                    expected.append((doc_id, template_id, start, overlap))
    matches_df = find_matching_blocks(documents(spark, texts), templates, 0.6)
    assert len({template_id for _, template_id, _, _ in expected}) == len(templates)
    assert (
        sorted(matches_df.select("doc_id", "template", "start", "overlap").collect())
        == expected
    )


def test_scan_reports_labels_and_positions_without_python_udfs(spark, capsys):
    filler = " ".join(random_words(0, 20_000))
    texts = [
        *NOTICES,
        *(f"{filler} {notice} {filler}" for notice in NOTICES),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, texts, [*range(len(texts) - 2), None, None])
    scan_df = scan_licenses(docs_df, TEMPLATES)
    rows = collect_sorted_by_id(scan_df)
    assert [row["labels"] for row in rows] == [*NOTICES.values()] * 2 + [""] * len(
        EDGE_CASE_TEXTS
    )
    for words, row in zip(map(words_of, texts[:-2]), rows):
        positions = [
            position
            for phrase in map(str.split, PHRASES)
            for position, window in enumerate(sliding_windows(words, len(phrase)))
            if list(window) == phrase
        ]
        assert (row["n_words"], row["n_base"]) == (len(words), len(positions))
        assert row["first_word"] == min(positions, default=None)
        assert row["last_word"] == max(positions, default=None)
        assert 0.9 <= row["score"] <= 1 if row["labels"] else row["score"] == 0

    scan_df.explain()
    find_matching_blocks(docs_df).explain()
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
