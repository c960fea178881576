"""Arrow utilities for recurrences that window functions cannot express.

Average cost and lot matching each need a sequential pass over a block. Spark shuffles and sorts
the blocks; each task then processes many small blocks per call, which avoids the per-group
overhead of ``applyInPandas``.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotbook.schemas import SHARES_DECIMAL
from lotbook.session import limit_arrow_batches

BlockFunction = Callable[[pa.Table, np.ndarray], pa.Table]

SHARE_SCALE_FACTOR = 10**SHARES_DECIMAL.scale
_SHARES = pa.decimal128(SHARES_DECIMAL.precision, SHARES_DECIMAL.scale)
_MILLIONTHS = pa.decimal128(SHARES_DECIMAL.precision, 0)
_SPILL_THRESHOLD_BYTES = 16 * 2**20


def map_blocks(
    df: DataFrame,
    block_keys: Sequence[str],
    order_by: Sequence[str],
    func: BlockFunction,
    schema: StructType,
    derived_columns: dict[str, Column] | None = None,
) -> DataFrame:
    """Apply ``func`` to a DataFrame that is already partitioned by ``block_keys``.

    ``func`` receives a table of complete blocks, each sorted by ``order_by``, and the start index
    of each block. It must return a table with at least the columns in ``schema``.
    ``derived_columns`` are added after the sort to keep the sorted rows narrow.
    """
    limit_arrow_batches(df.sparkSession, None)
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = _align_batches_to_blocks(batches, block_keys)
        results = (
            func(table, _find_block_starts(table, block_keys)) for table in tables
        )
        return buffer_results(results, arrow_schema)

    sorted_df = df.sortWithinPartitions(*block_keys, *order_by)
    return sorted_df.withColumns(derived_columns or {}).mapInArrow(
        process_partition, schema
    )


def buffer_results(
    results: Iterator[pa.Table], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer all results before yielding any, spilling large outputs to the task's local disk.

    If a worker writes while Spark is still sending input, the socket buffers can fill in both
    directions and deadlock the task.
    """
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").partition(",")[0] or None
    with SpooledTemporaryFile(_SPILL_THRESHOLD_BYTES, dir=spill_dir) as spool:
        with pa.ipc.new_stream(spool, schema) as writer:
            for result in results:
                writer.write_table(result.select(schema.names).cast(schema), 20_000)
        spool.seek(0)
        yield from pa.ipc.open_stream(spool)


def get_share_deltas(
    table: pa.Table, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's ``shares`` and each block's opening shares as exact micro-shares.

    Nulls become 0. Values are int64 if no sum of them can overflow, and Python integers otherwise.
    """
    micro_shares = _to_micro_shares(
        [*table["shares"].chunks, *get_opening_values(table, starts, "shares").chunks]
    )
    return micro_shares[: len(table)], micro_shares[len(table) :]


def from_millionths(micro_shares: np.ndarray) -> pa.Array:
    """Convert integer micro-shares (millionths of a share) to decimal share counts."""
    arrow_type = _MILLIONTHS if micro_shares.dtype == object else pa.int64()
    return pa.array(micro_shares, arrow_type).cast(_MILLIONTHS).view(_SHARES)


def expand_to_rows(
    block_values: np.ndarray, starts: np.ndarray, num_rows: int
) -> np.ndarray:
    """Repeat each block's value for every row in that block."""
    return np.repeat(block_values, np.diff(starts, append=num_rows))


def running_sum(
    deltas: np.ndarray, starts: np.ndarray, opening_values: np.ndarray | int = 0
) -> np.ndarray:
    """Compute an exact integer running sum per block, starting from the block's opening value."""
    sums = np.cumsum(deltas)
    return sums + expand_to_rows(
        opening_values + deltas[starts] - sums[starts], starts, len(deltas)
    )


def with_running_totals(
    table: pa.Table, starts: np.ndarray, columns: Sequence[str]
) -> pa.Table:
    """Replace ``columns`` with per-block running sums that are null from the first null onward."""
    for name in columns:
        values = table[name]
        if values.type == _SHARES:
            sums = from_millionths(running_sum(_to_micro_shares(values.chunks), starts))
        else:
            # Sum blocks separately so large amounts in one don't cause precision loss in another.
            blocks = np.split(values.fill_null(0).to_numpy(), starts[1:])
            sums = pa.array(0 + np.concatenate([block.cumsum() for block in blocks]))
        if values.null_count:
            null_counts = running_sum(np.asarray(values.is_null()).astype(int), starts)
            sums = pc.if_else(null_counts == 0, sums, pa.scalar(None, sums.type))
        table = table.drop_columns(name).append_column(name, sums)
    return table


def get_opening_values(
    table: pa.Table, starts: np.ndarray, name: str
) -> pa.ChunkedArray:
    """Return a column's ``opening_`` value per block, or 0 for the first block of a history."""
    zero = pa.scalar(0).cast(table[name].type)
    if f"opening_{name}" in table.column_names:
        return table[f"opening_{name}"].take(starts).fill_null(zero)
    return pa.chunked_array([pa.repeat(zero, len(starts))])


def solve_linear_recurrence(
    factors: np.ndarray, addends: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Solve ``x[i] = factors[i] * x[i - 1] + addends[i]`` per block using recursive doubling.

    Unlike dividing by a running product, this cannot overflow on a long history. NaN propagates
    through multiplication by zero, so an unknown amount stays unknown after the position closes.
    """
    factors, result = factors.copy(), addends.copy()
    row_index = row_index_in_block(starts, len(addends))
    for bit in range(int(row_index.max()).bit_length()):
        stride = 2**bit
        same_block = row_index[stride:] >= stride
        result[stride:] += np.where(
            same_block, factors[stride:] * result[:-stride], 0.0
        )
        factors[stride:] *= np.where(same_block, factors[:-stride], 1.0)
    return result


def row_index_in_block(starts: np.ndarray, num_rows: int) -> np.ndarray:
    """Return each row's zero-based index within its block."""
    return np.arange(num_rows) - expand_to_rows(starts, starts, num_rows)


def _to_micro_shares(shares: Sequence[pa.Array]) -> np.ndarray:
    unscaled = pa.concat_arrays(shares).view(_MILLIONTHS).fill_null(0)
    if np.abs(unscaled.cast(pa.float64())).sum() < 2**62:
        return unscaled.cast(pa.int64()).to_numpy()
    return np.array([int(value) for value in unscaled.to_pylist()], dtype=object)


def _align_batches_to_blocks(
    batches: Iterator[pa.RecordBatch], block_keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Regroup batches into tables that end on block boundaries."""
    pending = []
    for batch in filter(len, batches):
        last_start = _find_block_starts(batch, block_keys)[-1]
        if last_start:
            yield pa.Table.from_batches([*pending, batch.slice(0, last_start)])
            pending = []
        pending.append(batch.slice(last_start))
    if pending:
        yield pa.Table.from_batches(pending)


def _find_block_starts(
    table: pa.Table | pa.RecordBatch, block_keys: Sequence[str]
) -> np.ndarray:
    """Return the indexes where the keys differ from the previous row, using null-safe equality."""
    same_keys = np.ones(len(table) - 1, dtype=bool)
    for key in block_keys:
        previous = table[key][:-1]
        current = table[key][1:]
        both_null = pc.and_(previous.is_null(), current.is_null())
        same_keys &= np.asarray(
            pc.coalesce(pc.equal(previous, current), both_null), dtype=bool
        )
    return np.flatnonzero(np.concatenate(([True], ~same_keys)))
