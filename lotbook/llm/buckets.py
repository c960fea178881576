"""Bring equal hashes together when every row of a corpus yields hundreds of them.

A Spark row per hash would cost several times the hash itself. Tasks therefore send *parcels*: one
row per destination bucket, holding each field of its records as a binary column. Spark shuffles
the parcels, and NumPy sorts a bucket at a time.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, octet_length

from lotbook.llm.arrays import (
    to_binary_array,
    flatten_binary,
    splitmix64,
    release_memory,
    find_runs,
)
from lotbook.llm.texts import text_bytes, slice_texts
from lotbook.session import limit_arrow_batches, get_shuffle_partitions

# About how much text one bucket stands for. A task needs up to ten times as much memory.
BUCKET_TEXT_BYTES = "spark.lotbook.bucketTextBytes"
DEFAULT_BUCKET_TEXT_BYTES = 16 * 2**20
# A text yields about one key per word. Keys from other sources are weighed at this rate.
TEXT_BYTES_PER_KEY = 6

# The sample holds this much text per bucket, so a key that it shows HOT_SIGHTINGS times is as
# frequent as about one in a hundred words of a bucket.
SAMPLE_BYTES_PER_BUCKET = 2048
HOT_KEY_MIN_OCCURRENCES = 4
# Bounds what travels with each task. Further hot keys are counted in their buckets like any other.
MAX_HOT_KEYS = 2**17


@dataclass(frozen=True)
class Buckets:
    """How many buckets a corpus needs, and which keys are too frequent to send to a single one.

    Attributes:
        count: The number of buckets.
        portion_bytes: How much text a task turns into parcels at a time.
        hot: Sorted keys that are certain to occur several times. No result depends on which.
    """

    count: int
    portion_bytes: int
    hot: np.ndarray

    @classmethod
    def plan(
        cls, docs: DataFrame, keys_of: Callable[[pa.Array], np.ndarray]
    ) -> "Buckets":
        """Measure all texts, and look for hot keys among those of a sample."""

        def keys_by_portion(texts: pa.Array) -> np.ndarray:
            return np.concatenate([keys_of(texts[part]) for part in slice_texts(texts)])

        all_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        texts = docs.select(text_bytes())
        return cls.for_keys(texts, keys_by_portion, all_bytes / TEXT_BYTES_PER_KEY)

    @classmethod
    def for_keys(
        cls,
        values: DataFrame,
        keys_of: Callable[[pa.Array], np.ndarray],
        all_keys: float,
    ) -> "Buckets":
        """Like :meth:`plan`, for one column of any ``values`` that yield about ``all_keys``."""
        spark = values.sparkSession
        all_bytes = max(1, all_keys * TEXT_BYTES_PER_KEY)
        bucket_bytes = int(
            spark.conf.get(BUCKET_TEXT_BYTES, str(DEFAULT_BUCKET_TEXT_BYTES))
        )
        # A batch may exceed its limit by one row, and should still make a single portion.
        limit_arrow_batches(spark, bucket_bytes // 9)
        # Every partition gets the same number of buckets.
        partitions = get_shuffle_partitions(spark)
        count = partitions * max(1, round(all_bytes / bucket_bytes / partitions))

        def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch({"key": keys_of(batch[0]).view(np.int64)})

        sample = values.sample(
            min(1.0, SAMPLE_BYTES_PER_BUCKET * count / all_bytes), seed=0
        )
        sightings = sample.mapInArrow(sample_keys, "key long").groupBy("key")
        hottest = (
            sightings.count()
            .filter(col("count") >= HOT_KEY_MIN_OCCURRENCES)
            .orderBy(desc("count"))
        )
        hot = np.array([row.key for row in hottest.take(MAX_HOT_KEYS)], np.int64)
        return cls(count, bucket_bytes // 8, np.sort(hot.view(np.uint64)))

    def is_hot(self, keys: np.ndarray) -> np.ndarray:
        """Which keys are hot."""
        hot = np.zeros(len(keys), dtype=bool)
        # A table of leading bits spares nearly all keys the binary search.
        leads = np.zeros(2**20, dtype=bool)
        shift = np.uint64(44)
        leads[self.hot >> shift] = True
        maybe = np.flatnonzero(leads[(keys >> shift).view(np.int64)])
        nearest = self.hot.take(np.searchsorted(self.hot, keys[maybe]), mode="clip")
        hot[maybe] = nearest == keys[maybe]
        return hot

    def by_key(
        self, key: np.ndarray, owner: np.ndarray, **fields: np.ndarray
    ) -> pa.RecordBatch:
        """Parcel records so that equal keys meet, except that a hot key is spread by owner."""
        address, hot = key.copy(), self.is_hot(key)
        address[hot] = splitmix64(key[hot] + owner[hot].view(np.uint64))
        return self._parcels(address, {"key": key, "owner": owner, **fields})

    def by_owner(self, owner: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
        """Parcel records so that those of one owner meet."""
        return self._parcels(owner.view(np.uint64), {"owner": owner, **fields})

    def _parcels(
        self, address: np.ndarray, fields: dict[str, np.ndarray]
    ) -> pa.RecordBatch:
        bucket = (address % np.uint64(self.count)).astype(
            np.min_scalar_type(self.count)
        )
        order = np.argsort(bucket, kind="stable")
        starts, _ = find_runs(bucket[order])
        edges = np.append(starts, len(order))
        packed = {
            name: to_binary_array(values[order], edges)
            for name, values in fields.items()
        }
        return pa.record_batch(
            {"bucket": bucket[order[starts]].astype(np.int32), **packed}
        )


def packed_records_schema(fields: Sequence[str]) -> str:
    """The Spark schema of parcels whose records have these fields."""
    return ", ".join(["bucket int", *(f"{name} binary" for name in fields)])


def unpack_field(parcels: pa.Table, field: str, dtype: type) -> np.ndarray:
    """One field of all records in some parcels."""
    return np.concatenate(
        [flatten_binary(chunk)[0] for chunk in parcels[field].chunks]
    ).view(dtype)


def apply_per_bucket(
    parcels: DataFrame, function: Callable[[pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    """Shuffle parcels, dealing the buckets out evenly, and apply a function to each bucket."""

    def apply(bucket: pa.Table) -> pa.Table:
        result = pa.Table.from_batches([function(bucket)])
        release_memory()
        return result

    apply.__name__ = function.__name__
    dealt = parcels.repartitionById(
        get_shuffle_partitions(parcels.sparkSession), "bucket"
    )
    return dealt.groupBy("bucket").applyInArrow(apply, schema)
