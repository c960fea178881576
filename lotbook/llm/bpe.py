"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Spark applies the ranked merges to the byte arrays of distinct words, with the vocabulary embedded
as a literal in the query plan. The most frequent words in the corpus are encoded once and broadcast
as a dictionary of bounded size. Each task encodes the remaining words locally. Words are shuffled
for counting, but texts are never shuffled.
"""

import base64
import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    bit_count,
    call_function,
    coalesce,
    col,
    concat,
    flatten,
    floor,
    from_json,
    get,
    inline,
    lit,
    log2,
    map_from_entries,
    pmod,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from lotbook.llm.arrays import flatten_binary, to_list_array
from lotbook.llm.pretokens import BLOCK_BYTES, WordBlock, word_splitter
from lotbook.llm.texts import BATCH_BYTES, text_bytes
from lotbook.session import limit_arrow_batches, materialize

# Up to this many bytes, merging one pair per step is cheaper than re-ranking all pairs. That method
# uses one bit of a long per pair, so this limit cannot be raised.
SHORT_WORD_BYTES = 64
# Longer words are excluded from the dictionary so that its word count bounds its size.
DICTIONARY_WORD_BYTES = 24

_WORDS_PER_TASK = 2**15
_MAX_SLICE_LENGTH = 2**30
# A merge key is an int with the boundary index in these low bits and the merge rank above them.
_BOUNDARY_BITS = 7
_NO_RANK = 2 ** (31 - _BOUNDARY_BITS) - 1
_RankLookup = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Vocabulary:
    """The tokens of a BPE vocabulary as byte strings in rank order. A token's rank is also its id.

    As in any trained BPE vocabulary, a token must rank after the two tokens that form it.
    """

    pieces: Sequence[bytes]

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "Vocabulary":
        """Read a tiktoken file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        tokens = {
            int(rank): base64.b64decode(token) for token, rank in filter(None, lines)
        }
        return cls([tokens.get(rank, b"") for rank in range(max(tokens) + 1)])

    def byte_ids(self, words: pa.Array) -> pa.ListArray:
        """Convert each word to single-byte token ids, the starting point for merging."""
        ids = np.array(
            [self.pieces.index(bytes([value])) for value in range(256)], np.int32
        )
        data, offsets = flatten_binary(words)
        return to_list_array(ids[data], offsets)

    def merges(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(left_id, right_id, merged_id)`` for every mergeable token pair."""
        ids = {token: rank for rank, token in enumerate(self.pieces)}
        for token, rank in ids.items():
            for split in range(1, len(token)):
                if token[:split] in ids and token[split:] in ids:
                    yield ids[token[:split]], ids[token[split:]], rank


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    dictionary_words: int = 1_250_000,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Encode the ``text`` of every row as tiktoken does, without special tokens.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        vocabulary: The BPE vocabulary.
        dictionary_words: Maximum number of frequent words to broadcast. Does not affect results.
        block_bytes: Bytes of text that a task encodes at a time. Does not affect results.

    Returns:
        One row per input row, including duplicates and null ids, with ``doc_id`` and ``ids``
        columns. ``ids`` is empty for null or empty text.
    """
    limit_arrow_batches(docs.sparkSession, BATCH_BYTES)
    splitter = word_splitter()
    texts = docs.select("doc_id", text_bytes().alias("text"))
    broadcast_dictionary = docs.sparkSession.sparkContext.broadcast(
        _build_word_dictionary(texts, vocabulary, dictionary_words)
    )
    pa.default_memory_pool().release_unused()

    def look_up_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in splitter.blocks(batches, block_bytes):
            rare_words, parts = _split_by_dictionary(block, broadcast_dictionary.value)
            rows = pa.StructArray.from_arrays([block.doc_ids, parts], ["id", "parts"])
            yield _to_single_row_batch(
                words=vocabulary.byte_ids(rare_words), texts=rows
            )

    def assemble_document(text: Column) -> Column:
        parts = transform(
            text["parts"],
            lambda part: coalesce(get("folded", part["word"]), part["ids"]),
        )
        return struct(text["id"].alias("doc_id"), flatten(parts).alias("ids"))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    text_type = f"struct<id:{id_type}, parts:array<struct<ids:array<int>, word:int>>>"
    blocks = texts.mapInArrow(
        look_up_words, f"words array<array<int>>, texts array<{text_type}>"
    )
    encoded = blocks.select("texts", _encode_words("words", vocabulary).alias("folded"))
    return encoded.select(inline(transform("texts", assemble_document)))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null input returns null; an unknown id raises."""
    return _concatenate(ids, vocabulary.pieces)


def encode_little_endian(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Serialize an array of token ids as little-endian uint32, the format training jobs read."""
    return _concatenate(
        ids, [n.to_bytes(4, "little") for n in range(len(vocabulary.pieces))]
    )


def _concatenate(ids: Column | str, tokens: Sequence[bytes]) -> Column:
    literal = lit(json.dumps([base64.b64encode(token).decode() for token in tokens]))
    # Casts between binary and string are lossless, and only strings can be joined in one pass.
    lookup = from_json(literal, "array<binary>").cast("array<string>")
    return array_join(transform(ids, lambda id_: lookup[id_]), "").cast("binary")


def _build_word_dictionary(
    texts: DataFrame, vocabulary: Vocabulary, limit: int
) -> pa.RecordBatch:
    """Build a ``word`` to ``ids`` lookup of all tokens and up to ``limit`` other frequent words.

    A word that is itself a token maps to that token's id, even if merging would not produce it.
    """
    splitter = word_splitter()
    tokens = pa.array(vocabulary.pieces, pa.binary())

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in splitter.blocks(batches, BLOCK_BYTES):
            counts = np.zeros(len(block.words), np.int64)
            np.add.at(counts, block.texts.values.to_numpy(), 1)
            word_counts = pa.record_batch({"word": block.words, "uses": counts})
            is_short = pc.less_equal(
                pc.binary_length(block.words), DICTIONARY_WORD_BYTES
            )
            yield word_counts.filter(
                pc.and_not(is_short, pc.is_in(block.words, tokens))
            )

    def pack_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pa.chunked_array(
            [batch["word"] for batch in batches], pa.binary()
        ).combine_chunks()
        yield _to_single_row_batch(word=words, words=vocabulary.byte_ids(words))

    counts_by_word = texts.mapInArrow(count_words, "word binary, uses long").groupBy(
        "word"
    )
    binned = counts_by_word.agg(floor(4 * log2(F.sum("uses"))).alias("grade"))
    repeated = materialize(binned.filter("grade > 0"))
    selected_bins, num_selected = [], 0
    for freq_bin, num_words in sorted(
        repeated.groupBy("grade").count().collect(), reverse=True
    ):
        if num_selected + num_words > limit:
            break
        selected_bins.append(freq_bin)
        num_selected += num_words
    frequent = (
        repeated.filter(col("grade").isin(selected_bins))
        .repartition(max(1, math.ceil(num_selected / _WORDS_PER_TASK)))
        .mapInArrow(pack_words, "word array<binary>, words array<array<int>>")
        .select("word", _encode_words("words", vocabulary).alias("ids"))
        .toArrow()
    )
    token_ids = to_list_array(
        np.arange(len(tokens), dtype=np.int32), np.arange(len(tokens) + 1)
    )
    return pa.record_batch(
        {
            name: pa.concat_arrays(
                [base, *pc.list_flatten(frequent[name]).cast(base.type).chunks]
            )
            for name, base in (("word", tokens), ("ids", token_ids))
        }
    )


def _split_by_dictionary(
    block: WordBlock, dictionary: pa.RecordBatch
) -> tuple[pa.Array, pa.ListArray]:
    """Return the block's rare words (not in the dictionary) and each text as a list of parts.

    A part holds either the ``ids`` of a run of known words or the index of one rare ``word``.
    """
    # This argument order builds the hash table on the smaller side.
    matches = pc.index_in(dictionary["word"], block.words)
    dict_indices = np.full(len(block.words), -1, np.int32)
    dict_indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
    is_rare = dict_indices < 0
    word_indices = block.texts.values.to_numpy()
    known_ids = dictionary["ids"].take(
        pa.array(dict_indices, mask=is_rare).take(word_indices)
    )
    rare_positions = np.flatnonzero(is_rare[word_indices])
    text_offsets = block.texts.offsets.to_numpy()
    part_offsets = np.unique(
        np.concatenate((text_offsets, rare_positions, rare_positions + 1))
    )
    first_words = word_indices[part_offsets[:-1]]
    rare_indices = pa.array(
        np.cumsum(is_rare)[first_words] - 1, pa.int32(), ~is_rare[first_words]
    )
    runs = to_list_array(known_ids.values, known_ids.offsets.to_numpy()[part_offsets])
    parts = pa.StructArray.from_arrays([runs, rare_indices], ["ids", "word"])
    return block.words.filter(is_rare), to_list_array(
        parts, np.searchsorted(part_offsets, text_offsets)
    )


def _to_single_row_batch(**columns: pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        {name: to_list_array(a, [0, len(a)]) for name, a in columns.items()}
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for reuse in ``body``. Aggregating an empty array avoids a copy."""
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def _encode_words(words_col: str, vocabulary: Vocabulary) -> Column:
    """Apply BPE merges to each word in an array, using a literal lookup from id pair to rank.

    Spark map lookups are linear scans, so the literal is a hash table: an array of small maps.
    Each map is keyed by the left id alone, because the slot then determines the right id. The
    literal is parsed once per array, which is cheaper than serializing it to every task as objects.
    """
    num_slots = len(vocabulary.pieces) + 1
    multiplier = 2_654_435_761
    table = [[] for _ in range(num_slots)]
    for left, right, rank in vocabulary.merges():
        table[(left * multiplier + right) % num_slots].append((left, rank))

    def parse_table(table_json: Column) -> Column:
        return transform(
            from_json(table_json, "array<array<array<int>>>"),
            lambda slot: map_from_entries(
                transform(slot, lambda e: struct(e[0], e[1]))
            ),
        )

    def apply_merges(rank_maps: Column) -> Column:
        def get_rank(left: Column, right: Column) -> Column:
            return rank_maps[pmod(left * multiplier + right, num_slots)][left]

        def encode_word(word: Column) -> Column:
            short_case = when(
                size(word) <= SHORT_WORD_BYTES, _merge_one_pair_per_step(word, get_rank)
            )
            return short_case.otherwise(
                _merge_by_rank(word, get_rank, len(vocabulary.pieces))
            )

        return transform(words_col, encode_word)

    return _let(
        _let(lit(json.dumps(table, separators=(",", ":"))), parse_table), apply_merges
    )


def _pair_ranks(ids: Column, get_rank: _RankLookup) -> Column:
    """Return the merge rank of each id paired with the next one, and null for the last id."""
    return zip_with(ids, F.slice(ids, 2, _MAX_SLICE_LENGTH), get_rank)


def _merge_one_pair_per_step(word: Column, get_rank: _RankLookup) -> Column:
    """Merge the leftmost lowest-rank pair in each step, re-ranking only the two new pairs.

    The ``bids`` field holds a merge key per pair: its rank followed by the byte boundary between
    its tokens. The smallest key identifies the next pair to merge. That pair's index is its
    boundary minus the number of earlier boundaries already merged, tracked in the ``closed``
    bitmask. Finding it with ``array_position`` would cost as much as the rest of the step.
    """
    # Pad both ends with a sentinel id that never merges, so every pair has two neighbours.
    sentinel = array(lit(-1))

    def make_state(ids: Column, keys: Column, merged_mask: Column) -> Column:
        return struct(ids.alias("ids"), keys.alias("bids"), merged_mask.alias("closed"))

    def pack_key(rank: Column, boundary: Column) -> Column:
        return shiftleft(coalesce(rank, lit(_NO_RANK)), _BOUNDARY_BITS).bitwiseOR(
            boundary
        )

    def get_boundary(key: Column) -> Column:
        return key.bitwiseAND(2**_BOUNDARY_BITS - 1)

    def merge_at(state: Column, min_key: Column, pos: Column) -> Column:
        ids = state["ids"]
        keys = state["bids"]
        merged_id = shiftright(min_key, _BOUNDARY_BITS)
        new_keys = array(
            pack_key(get_rank(ids[pos - 1], merged_id), get_boundary(keys[pos - 1])),
            pack_key(get_rank(merged_id, ids[pos + 2]), get_boundary(keys[pos + 1])),
        )
        return make_state(
            concat(
                F.slice(ids, 1, pos),
                array(merged_id),
                F.slice(ids, pos + 3, _MAX_SLICE_LENGTH),
            ),
            concat(
                F.slice(keys, 1, pos - 1),
                new_keys,
                F.slice(keys, pos + 3, _MAX_SLICE_LENGTH),
            ),
            state["closed"].bitwiseOR(
                _shift_left(lit(1).cast("long"), get_boundary(min_key))
            ),
        )

    def merge_step(state: Column, _: Column) -> Column:
        def merge_best_pair(min_key: Column) -> Column:
            index = get_boundary(min_key) - bit_count(
                _shift_left(state["closed"], 64 - get_boundary(min_key))
            )
            merged = _let(index, lambda pos: merge_at(state, min_key, pos))
            return when(min_key >= _NO_RANK << _BOUNDARY_BITS, state).otherwise(merged)

        return _let(array_min(state["bids"]), merge_best_pair)

    def make_initial_state(ids: Column) -> Column:
        return make_state(
            ids, transform(_pair_ranks(ids, get_rank), pack_key), lit(0).cast("long")
        )

    initial_state = _let(concat(sentinel, word, sentinel), make_initial_state)
    return aggregate(
        word,
        initial_state,
        merge_step,
        lambda acc: F.slice(acc["ids"], 2, size(acc["ids"]) - 2),
    )


def _shift_left(value: Column, num_bits: Column) -> Column:
    return call_function("shiftleft", value, num_bits)


def _merge_by_rank(word: Column, get_rank: _RankLookup, vocab_size: int) -> Column:
    """Merge all pairs of the lowest rank in each step, so each rank needs at most one step."""

    def make_state(ids: Column) -> Column:
        return _let(
            _pair_ranks(ids, get_rank),
            lambda ranks: struct(
                ids.alias("ids"), ranks.alias("ranks"), array_min(ranks).alias("best")
            ),
        )

    def merge_step(state: Column) -> Column:
        ids, min_rank = state["ids"], state["best"]
        # Markers: b starts a lowest-rank pair, m becomes the merged token and x is dropped. Regex
        # replacement is left to right and non-overlapping, matching BPE on runs of equal tokens.
        markers = transform(
            state["ranks"], lambda rank: when(rank == min_rank, "b").otherwise("-")
        )
        actions = regexp_replace(array_join(markers, ""), "b.", "mx")
        merged = zip_with(
            ids,
            F.split(actions, ""),
            lambda id_, action: when(action == "-", id_).when(action == "m", min_rank),
        )
        return _let(F.filter(merged, lambda id_: id_.isNotNull()), make_state)

    def run_steps(state: Column, depth: int) -> Column:
        """Run up to 32 ** depth steps. An aggregate cannot exit early but can skip nested ones."""
        if depth == 0:
            return merge_step(state)
        return aggregate(
            sequence(lit(1), lit(32)),
            state,
            lambda acc, _: when(acc["best"].isNull(), acc).otherwise(
                run_steps(acc, depth - 1)
            ),
        )

    return run_steps(make_state(word), math.ceil(math.log(vocab_size + 1, 32)))["ids"]
