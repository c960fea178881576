"""Detect license notices with an exact set-similarity join between text blocks and templates.

A block matches a template if it contains a given fraction of the template's distinct words. With
words sorted by ascending corpus frequency, a match must include a word from the template's
*prefix*, so only prefix words are used as join keys. The length and positional filters of Xiao et
al., "Efficient Similarity Joins for Near Duplicate Detection" (2008), prune candidates before the
exact overlap is computed.

Only built-in Spark functions are used, and document text is never shuffled.
"""

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_remove,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    forall,
    greatest,
    lit,
    lower,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lotbook.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from lotbook.llm.texts import row_key, text_or_empty
from lotbook.operators.skew import join_lookup

# Matches runs of non-alphanumeric ASCII characters in lowercased text.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIN_STRIDE = 8
# Limits the size of the vocabulary collected to the driver and of the broadcast index.
MAX_TEMPLATE_WORDS = 10_000

_INDEX_SCHEMA = (
    "template int, label string, family string, stride int, need int, "
    "token string, rarer array<string>, rest array<string>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.9,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Label each row by matching its ``text`` against exact ``phrases`` and ``templates``.

    Only the best match in each template family contributes a label. Matches are ranked by
    containment, then overlap, then template order. Null text is treated as empty. IDs may be null
    or duplicated.

    Returns:
        One row per input row: ``doc_id`` and ``n_words``; ``n_base``, ``first_word``, ``last_word``
        and ``base_labels`` for the phrase matches; all ``labels``; and a ``score``, which is 1 if
        a phrase matches, otherwise the highest template containment, or 0 if nothing matches.
    """
    match_priority = struct("containment", "overlap", -col("template"))
    template_matches = (
        _match_templates(docs, templates, min_containment)
        .groupBy("row_key", "family")
        .agg(
            max_by("label", match_priority).alias("label"),
            F.max("containment").alias("containment"),
        )
        .groupBy("row_key")
        .agg(
            collect_set("label").alias("matched"),
            F.max("containment").alias("containment"),
        )
    )
    phrase_positions = [
        _find_phrase_positions(phrase, label) for phrase, label in phrases.items()
    ]
    phrase_matches = _with_words(docs).select(
        "doc_id",
        "row_key",
        size("words").cast("long").alias("n_words"),
        concat(
            array().cast("array<struct<word:long, label:string>>"), *phrase_positions
        ).alias("places"),
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return join_lookup(phrase_matches, template_matches, ["row_key"]).select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(concat("places.label", coalesce("matched", array()))).alias(
            "labels"
        ),
        greatest((size("places") > 0).cast("double"), "containment").alias("score"),
    )


def find_matching_blocks(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.9,
) -> DataFrame:
    """Return all (block, template) pairs with a containment of at least ``min_containment``.

    Containment is the fraction of the template's distinct words found in the block. Blocks start
    every :func:`stride` words and are two strides long, so any passage of the template's length
    falls entirely within a block.

    Returns:
        ``doc_id``, the block's ``start`` and ``end`` word offsets, the ``template`` index, its
        ``label`` and ``family``, the ``overlap`` in words and the ``containment``.
    """
    return _match_templates(docs, templates, min_containment).drop("row_key")


def split_words(text: str) -> list[str]:
    """Split a template or phrase into lowercase words."""
    return [word for word in re.split(SEPARATORS, text.lower()) if word]


def stride(template: LicenseTemplate) -> int:
    """Round the template's word count up to a power of two, so templates can share blocks."""
    return max(MIN_STRIDE, 1 << (len(split_words(template.text)) - 1).bit_length())


def _with_words(docs: DataFrame) -> DataFrame:
    # Lowercasing non-ASCII letters preserves word boundaries and allows templates in any language.
    words = array_remove(split(lower(text_or_empty()), SEPARATORS), "")
    return docs.select("doc_id", row_key().alias("row_key"), words.alias("words"))


def _find_phrase_positions(phrase: str, label: str) -> Column:
    """Return the word offset and label of each occurrence of the phrase in ``words``."""
    phrase_words = split_words(phrase)

    def match_at(word: Column, pos: Column) -> Column:
        is_match = (word == phrase_words[0]) & (
            F.slice("words", pos + 1, len(phrase_words)) == lit(phrase_words)
        )
        match = struct(pos.cast("long").alias("word"), lit(label).alias("label"))
        return when(is_match, match)

    has_all_words = forall(
        lit(phrase_words), lambda word: array_contains("words", word)
    )
    return when(has_all_words, array_compact(transform("words", match_at))).otherwise(
        array()
    )


def _match_templates(
    docs: DataFrame, templates: Sequence[LicenseTemplate], min_containment: float
) -> DataFrame:
    if not 0 < min_containment <= 1:
        raise ValueError("the containment must be above 0 and at most 1")
    word_sets = [set(split_words(template.text)) for template in templates]
    if (
        not word_sets
        or not all(word_sets)
        or sum(map(len, word_sets)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates need words, but no more than {MAX_TEMPLATE_WORDS} in all"
        )
    tokenized_docs = _with_words(docs)
    word_order = _sort_words_by_frequency(tokenized_docs, set().union(*word_sets))
    entries = _prefix_entries(
        templates, word_sets, word_order, Fraction(str(min_containment))
    )
    prefix_index = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(entries), _INDEX_SCHEMA
    )

    prefix_words = lit(sorted({entry["token"] for entry in entries}))
    step = col("stride")
    last_start = greatest(size("words") - step - 1, lit(0))
    block = F.slice("words", col("start") + 1, 2 * step)
    blocks = (
        tokenized_docs.filter(arrays_overlap("words", prefix_words))
        .withColumn("stride", explode(lit(sorted(set(map(stride, templates))))))
        .withColumn("start", explode(sequence(lit(0), last_start, step)))
        .filter(arrays_overlap(block, prefix_words))
        # Only template words affect the overlap. array_intersect preserves the left array's order.
        .withColumn("tokens", array_intersect(lit(word_order), block))
        .withColumn("end", col("start") + size(block))
        .drop("words")
        .select("*", posexplode("tokens").alias("at", "token"))
    )
    min_overlap = col("need")
    shared_tokens = array_intersect("tokens", "rest")
    length_filter = size("tokens") >= min_overlap
    positional_filter = size("tokens") - col("at") >= min_overlap
    # Deduplicate pairs by keeping only the row for their rarest shared word.
    is_rarest = ~arrays_overlap("tokens", "rarer")
    return (
        blocks.join(broadcast(prefix_index), ["stride", "token"])
        .filter(
            length_filter
            & positional_filter
            & is_rarest
            & (size(shared_tokens) >= min_overlap)
        )
        .select(
            *("doc_id", "row_key", "start", "end", "template", "label", "family"),
            size(shared_tokens).alias("overlap"),
            (size(shared_tokens) / (size("rarer") + size("rest"))).alias("containment"),
        )
    )


def _sort_words_by_frequency(
    tokenized_docs: DataFrame, vocabulary: set[str]
) -> list[str]:
    """Sort the template vocabulary by ascending corpus frequency."""
    occurrences = tokenized_docs.select(explode_outer("words").alias("word"))
    counts = dict(
        occurrences.filter(col("word").isin(*vocabulary))
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _prefix_entries(
    templates: Sequence[LicenseTemplate],
    word_sets: list[set[str]],
    word_order: list[str],
    min_containment: Fraction,
) -> list[dict]:
    """Build an index entry per prefix word, splitting its template into ``rarer`` and ``rest``."""
    entries = []
    for template_index, (template, words) in enumerate(zip(templates, word_sets)):
        tokens = [word for word in word_order if word in words]
        min_overlap = math.ceil(min_containment * len(tokens))
        metadata = {
            "template": template_index,
            "label": template.label,
            "family": template.family,
        }
        metadata |= {"stride": stride(template), "need": min_overlap}
        for pos, token in enumerate(tokens[: len(tokens) - min_overlap + 1]):
            entries.append(
                metadata | {"token": token, "rarer": tokens[:pos], "rest": tokens[pos:]}
            )
    return entries
