"""Pack tokenized documents into training sequences with little padding.

A document is split only if it exceeds the sequence length. Spark computes a histogram of piece
lengths, which is used to build a cutting-stock plan. Each piece is then assigned a slot in the plan
based on its rank among pieces of the same length.
"""

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    expr,
    least,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer, pre_tokenizers

from lotbook.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_binary,
    slice_by_weight,
    concat_ranges,
    release_memory,
)
from lotbook.llm.cutting_stock import Pattern, plan_cuts
from lotbook.llm.pretokens import BLOCK_BYTES, WordBlock, word_splitter
from lotbook.llm.texts import BATCH_BYTES, text_bytes
from lotbook.session import limit_arrow_batches, materialize, get_shuffle_partitions

# Lengths are rounded up into this many size classes to bound the linear program and the plan.
SIZE_CLASSES = 256
# Pieces are ranked in equal-sized hash buckets (cells). The cap bounds the bucket offset table.
CELLS_PER_PARTITION, MAX_CELLS = 8, 2**16

_WORDS_PER_BATCH = 2**14


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path,
    sequence_length: int = 2048,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split every ``sequence_length`` tokens.

    Null or empty text yields only the EOS token. Special token strings are encoded as plain text.
    Every row yields its own pieces, including duplicate rows and rows with a null ID.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        tokenizer_file: Path to a byte-level BPE ``tokenizers`` file. Read only on the driver.
        sequence_length: Maximum number of tokens per piece.
        eos_id: Token ID appended to every document.

    Returns:
        One row per piece: ``doc_id``, its ``start`` and ``length`` in tokens, ``doc_tokens``, and
        the ``ids`` as unsigned 32-bit little-endian integers.
    """
    limit_arrow_batches(docs.sparkSession, BATCH_BYTES)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    pretokenizer = word_splitter()
    token_byte_lengths = _token_byte_lengths(Tokenizer.from_str(tokenizer_json))

    def tokenize_block(block: WordBlock) -> Iterator[pa.RecordBatch]:
        word_token_ids, word_offsets = _encode_words(
            block.words, tokenizer_json, token_byte_lengths
        )
        word_counts = np.diff(block.texts.offsets)
        token_counts = np.diff(word_offsets)
        for row_slice in slice_by_weight(word_counts + 1, 16 * _WORDS_PER_BATCH):
            word_indices = block.texts[row_slice].flatten().to_numpy()
            sizes = token_counts[word_indices]
            doc_offsets = sizes_to_offsets(sizes)[
                sizes_to_offsets(word_counts[row_slice])
            ]
            ids = np.insert(
                word_token_ids[concat_ranges(word_offsets[word_indices], sizes)],
                doc_offsets[1:],
                eos_id,
            )
            yield _split_into_pieces(
                block.doc_ids[row_slice], ids, np.diff(doc_offsets) + 1, sequence_length
            )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from chain.from_iterable(
            map(tokenize_block, pretokenizer.blocks(batches, BLOCK_BYTES))
        )
        release_memory()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(
        tokenize,
        f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(pieces: DataFrame, sequence_length: int = 2048) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` within it.

    Sequences are numbered from 0 and filled contiguously from offset 0. Existing ``sequence_id``
    and ``offset`` columns are replaced; all others pass through. The result is independent of row
    order. A length that is null, below 1 or above ``sequence_length`` raises ``ValueError``.
    """
    class_width = math.ceil(sequence_length / SIZE_CLASSES)
    capacity = sequence_length // class_width
    length = col("length")
    size_class = least(ceil(length / class_width), lit(capacity))
    size = when(length.between(1, sequence_length), size_class)
    pieces = pieces.drop("sequence_id", "offset")
    sized_pieces = materialize(
        pieces.select(size.alias("size"), struct("*").alias("piece"))
    )
    demand = dict(sized_pieces.groupBy("size").count().collect())
    if None in demand:
        raise ValueError(
            f"{demand[None]} pieces are not from 1 to {sequence_length} ids long"
        )
    placements = pieces.sparkSession.createDataFrame(
        _build_placement_table(plan_cuts(demand, capacity))
    )

    relative_rank = col("rank") - col("first_rank")
    assigned_pieces = (
        _rank_within_size(sized_pieces, demand)
        .join(broadcast(placements), "size")
        .filter(
            (relative_rank >= 0)
            & (relative_rank < col("per_sequence") * col("sequences"))
        )
        .withColumn(
            "sequence_id", col("first_sequence") + relative_rank % col("sequences")
        )
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    offset = F.sum("piece.length").over(sequence_window) - col("piece.length")
    return assigned_pieces.select("piece.*", "sequence_id", offset.alias("offset"))


def assemble_sequences(
    packed_pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into sequences.

    Returns:
        One row per sequence: ``sequence_id``, ``n_tokens``, the start ``offsets`` of its pieces,
        and its ``ids``, padded to ``sequence_length`` unless ``n_tokens`` is a power of two.
    """
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list("offset")).alias("offsets"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
    )
    padded_ids = rpad("ids", 4 * sequence_length, lit(pad_id.to_bytes(4, "little")))
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded_ids)
    )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token, indexed by token ID."""
    pretokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pretokenizer, pre_tokenizers.ByteLevel)
        and tokenizer.normalizer is None
    )
    if (
        not is_plain_byte_level
        or pretokenizer.add_prefix_space
        or not pretokenizer.use_regex
    ):
        raise ValueError(
            "the tokenizer must be a byte-level BPE that leaves its input unchanged"
        )
    vocabulary = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return byte_lengths


def _encode_words(
    words: pa.Array, tokenizer_json: str, token_byte_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode words and return the flattened token IDs and the word offsets into them."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Distinct words never hit the cache, and its entries would outlive the tokenizer in the worker.
    tokenizer.model._resize_cache(0)

    def encode_batch(start: int) -> list[int]:
        word_batch = pc.cast(words.slice(start, _WORDS_PER_BATCH), pa.string())
        [encoding] = tokenizer.encode_batch_fast(
            [word_batch.to_numpy(zero_copy_only=False).tolist()],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        return encoding.ids

    ids = np.fromiter(
        chain.from_iterable(map(encode_batch, range(0, len(words), _WORDS_PER_BATCH))),
        "<u4",
    )
    return ids, np.searchsorted(
        sizes_to_offsets(token_byte_lengths[ids]), flatten_binary(words)[1]
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // max_length)
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    start = concat_ranges(np.zeros_like(piece_counts), piece_counts) * max_length
    length = np.minimum(token_counts[doc_indices] - start, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": start,
            "length": length,
            "doc_tokens": token_counts[doc_indices],
            "ids": to_binary_array(ids, sizes_to_offsets(length)),
        }
    )


def _rank_within_size(sized_pieces: DataFrame, demand: dict[int, int]) -> DataFrame:
    """Assign zero-based ranks within each size class, ordering by hash to mix the corpus.

    Frequent sizes are hashed into multiple buckets. Each bucket is ranked independently, then
    offset by the total row count of the preceding buckets.
    """
    target_buckets = min(
        CELLS_PER_PARTITION * get_shuffle_partitions(sized_pieces.sparkSession),
        MAX_CELLS,
    )
    rows_per_bucket = max(1, sum(demand.values()) / target_buckets)
    buckets_per_size = [
        math.ceil(demand.get(size, 0) / rows_per_bucket)
        for size in range(SIZE_CLASSES + 1)
    ]
    fields = sized_pieces.select("piece.*").dtypes
    row_hash = xxhash64(
        *(col("piece")[name] for name, dtype in fields if "map<" not in dtype)
    )
    bucketed = sized_pieces.withColumn(
        "cell", pmod(row_hash, lit(np.array(buckets_per_size))[col("size")])
    )
    running_count = F.sum("count").over(Window.partitionBy("size").orderBy("cell"))
    bucket_offsets = (
        bucketed.groupBy("size", "cell")
        .count()
        .withColumn("earlier", running_count - col("count"))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("size", "cell").orderBy(row_hash)) - 1
    )
    return bucketed.join(broadcast(bucket_offsets), ["size", "cell"]).select(
        "size", "piece", (col("earlier") + rank_in_bucket).alias("rank")
    )


def _build_placement_table(patterns: list[Pattern]) -> pa.Table:
    """Map rank ranges to sequence ID ranges, with one row per pattern and size."""
    columns = ("size", "first_rank", "per_sequence", "first_sequence", "sequences")
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern in patterns:
        for size, per_sequence in pattern.items.items():
            rows.append(
                (size, next_rank[size], per_sequence, first_sequence, pattern.bins)
            )
            next_rank[size] += per_sequence * pattern.bins
        first_sequence += pattern.bins
    return pa.table(
        dict(zip(columns, np.array(rows, np.int64).reshape(-1, len(columns)).T))
    )
