"""Helpers to read file streams, start streaming queries and replay a table as a stream.

Every stream passes its micro-batches to an idempotent handler that commits atomically.
Combined with Spark's checkpoint, this ensures a restart neither loses nor duplicates input.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lotbook.session import scratch_folder


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        checkpoint: The checkpoint location on shared storage. Reuse it to resume.
        interval: The trigger interval, such as ``"1 minute"``. If omitted, the query
            processes all available data and stops, which suits an external scheduler.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` on each micro-batch."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(lambda batch_df, batch_id: process_batch(batch_df))
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str | int,
) -> DataFrame:
    """Stream the files that arrive in a folder. ``options`` are passed to Spark's file source."""
    return (
        spark.readStream.schema(schema)
        .format(file_format)
        .options(**options)
        .load(folder)
    )


def replay(
    df: DataFrame,
    arrival_column: str,
    start_query: Callable[[DataFrame, StreamConfig], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay a stored table through a streaming query, for testing or backfill.

    Rows are written to the shared scratch folder in roughly equal batches, ordered by
    ``arrival_column``. After each batch, ``start_query`` resumes from the checkpoint and
    processes all available data.
    """
    folder = scratch_folder(df.sparkSession, "replay")
    for stream_df in deliver(df, arrival_column, f"{folder}/landed", num_batches):
        start_query(stream_df, StreamConfig(f"{folder}/progress")).awaitTermination()


def deliver(
    df: DataFrame, arrival_column: str, folder: str, num_batches: int = 3
) -> Iterator[DataFrame]:
    """Write batches to ``folder`` in arrival order, yielding a stream over it after each write."""
    for batch_df in split_into_batches(df, arrival_column, num_batches):
        batch_df.write.mode("append").parquet(folder)
        yield read_file_stream(df.sparkSession, folder, df.schema)


def split_into_batches(
    df: DataFrame, arrival_column: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split ``df`` into at most ``num_batches`` roughly equal batches, in arrival order."""
    fractions = [i / num_batches for i in range(1, num_batches)]
    quantiles = percentile_approx(arrival_column, [*fractions, 1.0]).cast(
        "array<string>"
    )
    split_points = dict.fromkeys((df.agg(quantiles).first()[0] or [])[:-1])
    predicates = [
        col(arrival_column) >= lit(point).cast(df.schema[arrival_column].dataType)
        for point in split_points
    ]
    bounds = pairwise([lit(True), *predicates, lit(False)])
    return [df.filter(lower & ~upper) for lower, upper in bounds]
