"""Remove passages that occur more than once in a corpus, using difference-cover sampling.

For any two positions, a difference cover modulo a period guarantees a shift smaller than the period
that moves both onto the cover. So only the short word n-grams that start on the cover (*anchors*)
need to be hashed and shuffled: any two equal windows contain an anchor at the same offset. Duplicate
anchors are then expanded to the surrounding windows, and only those candidates are compared in full.

Occurrences are counted rather than compared pairwise, so a passage shared by millions of documents
costs no more than the same number of distinct passages. Windows are compared by 96-bit hashes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, when

from lotbook.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    is_duplicated,
    to_list_array,
    concat_ranges,
    find_runs,
)
from lotbook.llm.buckets import (
    Buckets,
    packed_records_schema,
    apply_per_bucket,
    unpack_field,
)
from lotbook.llm.texts import (
    RollingHash,
    Words,
    wrap_in_struct,
    row_key,
    text_bytes,
    slice_texts,
)
from lotbook.operators.skew import join_lookup

# Perfect difference sets by period: every difference of two positions occurs exactly once.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}
# Word positions are shuffled as 16-bit halves. The high half is nearly always 0 and compresses well.
_POSITION_FIELDS = ("place_low", "place_high")


@dataclass(frozen=True)
class AnchorScheme:
    """The sparsest difference cover whose anchors are at least a third of the window length."""

    window: int

    @property
    def period(self) -> int:
        """The modulus of the cover."""
        return max(
            v for v in DIFFERENCE_COVERS if 3 * (self.window - v + 1) >= self.window
        )

    @property
    def length(self) -> int:
        """The anchor length in words: the window length minus the largest shift."""
        return self.window - self.period + 1

    def anchors(self, words: Words) -> np.ndarray:
        """Return the word indices at which anchors start."""
        on_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        return np.flatnonzero(
            on_cover[words.place % self.period] & (words.left >= self.length)
        )


def find_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Find and remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including those within one document. Every row is counted, so
    duplicate rows are repeats; ids may be null or non-unique. Null texts and texts shorter than
    a window are unchanged.

    Returns:
        One row per input row: ``doc_id``, ``n_words``, ``n_removed``, the remaining ``text`` with
        its original whitespace, and the removed ``passages`` as half-open word ranges.
    """
    return _strip_repeated_passages(docs, window).select(
        "doc.doc_id", "n_words", "n_removed", "doc.text", "passages"
    )


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove repeated passages from ``text`` and drop rows this empties, keeping all columns."""
    is_fully_removed = (col("n_removed") > 0) & (col("n_removed") == col("n_words"))
    # Spark would push a filter down and evaluate the UDF again, in a second Python worker per task.
    return _strip_repeated_passages(docs, window).select(
        inline(when(~is_fully_removed, array("doc")))
    )


def _strip_repeated_passages(docs: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")

    @arrow_udf("n_words long, n_removed long, rest binary")
    def cut_passages(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_remove_spans(texts[chunk], spans[chunk]) for chunk in slice_texts(texts)]
        )

    docs_with_spans = join_lookup(
        wrap_in_struct(docs),
        _find_repeated_spans(docs, AnchorScheme(window)),
        ["row_key"],
    )
    remaining_text = coalesce(col("cut.rest").cast("string"), "doc.text")
    return docs_with_spans.withColumn(
        "cut", cut_passages(text_bytes("doc.text"), "spans")
    ).select(
        col("doc").withField("text", remaining_text).alias("doc"),
        "cut.n_words",
        "cut.n_removed",
        coalesce("spans", array()).alias("passages"),
    )


def _find_repeated_spans(docs: DataFrame, scheme: AnchorScheme) -> DataFrame:
    """Return the word ``spans`` to remove for each ``row_key`` that has any."""
    window = scheme.window

    def compute_hash_keys(texts: pa.Array) -> np.ndarray:
        words = Words(texts)
        rolling_hash = RollingHash(words.hashes())
        anchor_hashes = rolling_hash.of(scheme.anchors(words), scheme.length)
        return np.concatenate(
            (
                anchor_hashes,
                rolling_hash.of(np.flatnonzero(words.left >= window), window),
            )
        )

    buckets = Buckets.plan(docs, compute_hash_keys)

    def pack_ngrams(
        rows: pa.RecordBatch,
        words: Words,
        starts: np.ndarray,
        length: int,
        **extra_fields
    ):
        return buckets.by_key(
            RollingHash(words.hashes()).of(starts, length),
            rows["row_key"].to_numpy()[words.text_of[starts]],
            **_split_positions(words.place[starts]),
            **extra_fields,
        )

    def tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, Words]]:
        for batch in batches:
            for chunk in slice_texts(batch["text"], buckets.portion_bytes):
                yield batch[chunk], Words(batch["text"][chunk])

    def hash_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in tokenize_batches(batches):
            yield pack_ngrams(rows, words, scheme.anchors(words), scheme.length)

    def extend_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in tokenize_batches(batches):
            span_starts, span_ends = _word_ranges(words, rows["spans"])
            starts = concat_ranges(span_starts, span_ends - span_starts)
            starts = starts[words.left[starts] >= window]
            secondary_hashes = RollingHash(words.hashes(seed=1)).of(
                starts, window
            ) >> np.uint64(32)
            yield pack_ngrams(
                rows, words, starts, window, check=secondary_hashes.astype(np.uint32)
            )

    texts = docs.select(row_key().alias("row_key"), text_bytes().alias("text"))
    anchors = texts.mapInArrow(
        hash_anchors, packed_records_schema(["key", "owner", *_POSITION_FIELDS])
    )
    candidates = _spans_around_repeats(anchors, buckets, (1 - scheme.period, 1))
    windows = join_lookup(texts, candidates, ["row_key"], "inner").mapInArrow(
        extend_anchors,
        packed_records_schema(["key", "owner", *_POSITION_FIELDS, "check"]),
    )
    return _spans_around_repeats(windows, buckets, (0, window))


def _spans_around_repeats(
    packed_records: DataFrame, buckets: Buckets, span_offsets: Sequence[int]
) -> DataFrame:
    """Expand each duplicate key's position by ``span_offsets`` and merge the spans per document."""

    def keep_repeats(bucket: pa.Table) -> pa.RecordBatch:
        keys = unpack_field(bucket, "key", np.uint64)
        is_repeated = buckets.is_hot(keys)
        duplicate_idx = np.flatnonzero(is_duplicated(keys))
        if "check" in bucket.column_names:
            rank = np.unique(keys[duplicate_idx], return_inverse=True)[1]
            duplicate_idx = duplicate_idx[
                is_duplicated(
                    rank << 32 | unpack_field(bucket, "check", np.uint32)[duplicate_idx]
                )
            ]
        is_repeated[duplicate_idx] = True
        position_fields = _split_positions(_unpack_positions(bucket)[is_repeated])
        return buckets.by_owner(
            unpack_field(bucket, "owner", np.int64)[is_repeated], **position_fields
        )

    def merge_spans(bucket: pa.Table) -> pa.RecordBatch:
        row_keys = unpack_field(bucket, "owner", np.int64)
        positions = _unpack_positions(bucket)
        order = np.lexsort((positions, row_keys))
        row_keys = row_keys[order]
        starts = positions[order] + span_offsets[0]
        ends = positions[order] + span_offsets[1]
        island_ids = np.concatenate(([0], np.cumsum(starts[1:] > ends[:-1])))
        run_starts, run_lengths = find_runs(row_keys, island_ids)
        bounds = [np.maximum(starts[run_starts], 0), ends[run_starts + run_lengths - 1]]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        doc_starts, span_counts = find_runs(row_keys[run_starts])
        return pa.record_batch(
            {
                "row_key": row_keys[run_starts[doc_starts]],
                "spans": to_list_array(spans, sizes_to_offsets(span_counts)),
            }
        )

    repeats = apply_per_bucket(
        packed_records,
        keep_repeats,
        packed_records_schema(["owner", *_POSITION_FIELDS]),
    )
    return apply_per_bucket(
        repeats, merge_spans, "row_key long, spans array<struct<start:int, end:int>>"
    )


def _split_positions(positions: np.ndarray) -> dict[str, np.ndarray]:
    return dict(
        zip(
            _POSITION_FIELDS,
            (positions.astype(np.uint16), (positions >> 16).astype(np.uint16)),
        )
    )


def _unpack_positions(packed_records: pa.Table) -> np.ndarray:
    low, high = (
        unpack_field(packed_records, field, np.uint16).astype(np.int32)
        for field in _POSITION_FIELDS
    )
    return high << 16 | low


def _word_ranges(words: Words, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text spans to start and end indices into the flattened ``words``."""
    word_offsets = np.repeat(
        words.bounds[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, ends = spans.flatten().flatten()
    return word_offsets + starts.to_numpy(), word_offsets + ends.to_numpy()


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Remove each span and its trailing whitespace. ``rest`` is null for unchanged texts."""
    words = Words(texts)
    span_starts, span_ends = _word_ranges(words, spans)
    next_word_offsets = np.append(words.starts, len(words.data))[span_ends]
    span_sizes = (
        np.minimum(next_word_offsets, words.edges[words.text_of[span_starts] + 1])
        - words.starts[span_starts]
    )
    n_removed = words.total(span_starts, span_ends - span_starts)
    text_sizes = np.diff(words.edges)
    keep_mask = np.repeat(n_removed > 0, text_sizes)
    keep_mask[concat_ranges(words.starts[span_starts], span_sizes)] = False
    remaining_sizes = np.where(
        n_removed > 0, text_sizes - words.total(span_starts, span_sizes), 0
    )
    remaining_texts = pc.if_else(
        n_removed > 0,
        to_binary_array(words.data[keep_mask], sizes_to_offsets(remaining_sizes)),
        None,
    )
    return pa.StructArray.from_arrays(
        [words.counts, n_removed, remaining_texts], ["n_words", "n_removed", "rest"]
    )
