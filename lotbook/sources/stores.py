"""The three stores: the ledger, the security master and the price bars.

Each keeps two logs alongside its data: ``quarantine`` for rejected input, and ``audit`` for
the row counts of each load. Read them with :meth:`Table.recorded`.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lotbook import schemas
from lotbook.functions.periods import Periods, month_number
from lotbook.operators.bars import (
    find_duplicate_keys,
    count_bars,
    drop_superseded_bars,
    flatten_bars,
    select_bars_to_upsert,
    nest_bars,
    replace_histories,
    distinct_symbols,
    upsert_bars,
)
from lotbook.operators.relational import union_by_name
from lotbook.operators.responses import FETCH_ORDER, fetch_precedence
from lotbook.operators.skew import join_lookup, push_down_key_filter
from lotbook.schemas import BOOLEAN, INT, LONG, STRING, TIMESTAMP_NTZ, record
from lotbook.session import materialize
from lotbook.sources.table import Table

QUARANTINE, AUDIT = "quarantine", "audit"

# Stored rows carry lineage columns, which make loads idempotent.
STORED_LEDGER_SCHEMA = record(
    schemas.LEDGER_SCHEMA, schemas.SHEET_ORIGIN_SCHEMA, corrected_at=TIMESTAMP_NTZ
)
STORED_MASTER_SCHEMA = record(record(requested_id=STRING), schemas.SECURITIES_SCHEMA)
_BAR_ORIGIN_SCHEMA = record(
    daily=BOOLEAN, fetched_at=TIMESTAMP_NTZ, payload_id=LONG, pos=INT
)
STORED_BARS_SCHEMA = record(schemas.BARS_SCHEMA, origin=_BAR_ORIGIN_SCHEMA)


@dataclass(frozen=True)
class StoreLocations:
    """The paths of the three stores."""

    ledger: str
    master: str
    prices: str

    @classmethod
    def under(cls, root: str) -> "StoreLocations":
        """Return the default layout, with all stores under ``root``."""
        root = root.rstrip("/")
        return cls(f"{root}/ledger", f"{root}/master", f"{root}/prices")


def ledger_table(spark: SparkSession, location: str) -> Table:
    """Return the ledger table, partitioned by trade month."""
    return Table(spark, location, STORED_LEDGER_SCHEMA, Periods("date"))


def master_table(spark: SparkSession, location: str) -> Table:
    """Return the security master table, which is always overwritten in full."""
    return Table(spark, location, STORED_MASTER_SCHEMA)


class PriceStore:
    """Price bars partitioned by period, in files sorted by symbol and timestamp.

    A daily upsert reads and rewrites only the affected months, and a reload rewrites only the files
    containing its symbols. The initial history is partitioned by year to avoid small files.
    A write and its audit record are committed atomically.
    """

    BARS_PER_FILE = 2_000_000

    def __init__(self, spark: SparkSession, location: str):
        sort_columns = ("metadata.symbol", "timestamp", "origin", "bar_id")
        self.table = Table(
            spark, location, STORED_BARS_SCHEMA, None, sort_columns, self.BARS_PER_FILE
        )
        self.table.partition = Periods(
            "timestamp", self.table.properties.get("monthly_from", 0)
        )

    def bars(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the stored bars with flattened metadata."""
        return _flatten_documents(self.table.read(partitions))

    def adopt(self, path: str) -> None:
        """Initialize the store from existing Parquet files of nested bars, without copying them."""
        partitions = self._choose_layout(
            self.table.spark.read.schema(schemas.BARS_SCHEMA).parquet(path)
        )
        self.table.adopt(path, partitions)

    def upsert(self, fetched: DataFrame, audit: bool = True) -> None:
        """Upsert daily bars, skipping the write if all of them are superseded or already stored."""
        is_new = not self.table.version
        affected_partitions = (
            self._choose_layout(fetched)
            if is_new
            else self.table.partitions_of(fetched)
        )
        stored = self.bars(affected_partitions)
        upserts = materialize(select_bars_to_upsert(fetched, stored))
        if not upserts.isEmpty():
            on_staged = partial(self._audit, stored) if audit else None
            self.table.replace(
                nest_bars(upsert_bars(stored, upserts)), affected_partitions, on_staged
            )

    def replace_histories(self, histories: DataFrame) -> None:
        """Replace the full history of each symbol in ``histories``, skipping unchanged symbols."""
        histories = materialize(histories)
        if not self.table.version:
            self._choose_layout(histories)
        changed_symbols = materialize(self._differing_symbols(histories))
        if changed_symbols.isEmpty():
            return
        affected_files = self.table.files_with(
            lambda df: filter_by_symbols(_flatten_documents(df), changed_symbols)
        )
        stored = _flatten_documents(self.table.read_paths(affected_files))
        bars = replace_histories(
            stored, join_lookup(histories, changed_symbols, ["symbol"], "semi")
        )
        self.table.replace_files(
            nest_bars(bars), affected_files, partial(self._audit, stored)
        )

    def deduplicate(self) -> None:
        """Keep one bar per instrument and day, rewriting only the partitions with duplicates."""
        duplicate_keys = materialize(find_duplicate_keys(self.bars()))
        if affected_partitions := self.table.partitions_of(duplicate_keys):
            stored = self.bars(affected_partitions)
            deduplicated = nest_bars(drop_superseded_bars(stored, duplicate_keys))
            self.table.replace(
                deduplicated, affected_partitions, partial(self._audit, stored)
            )

    def compact(self) -> None:
        """Rewrite the whole store, compacting past monthly partitions into yearly ones."""
        documents = self.table.read()
        self._choose_layout(documents)
        self.table.replace(documents)

    def _differing_symbols(self, histories: DataFrame) -> DataFrame:
        """Return the symbols whose stored bar counts per response differ from ``histories``."""
        stored = filter_by_symbols(
            self.bars(), materialize(distinct_symbols(histories))
        )
        signed_bars = union_by_name(
            bars.select("symbol", "origin.*", lit(sign).alias("sign"))
            for bars, sign in ((histories, 1), (stored, -1))
        )
        count_diffs = signed_bars.groupBy("symbol", *FETCH_ORDER).agg(
            F.sum("sign").alias("off")
        )
        return distinct_symbols(count_diffs.filter("off <> 0"))

    def _audit(self, removed: DataFrame, staged: DataFrame) -> None:
        """Record row counts for the next commit, incrementally if the last audit is up to date."""
        table = self.table
        next_version = self.table.version + 1
        if table.properties.get("audited") == table.version:
            last_audit = table.last_note(AUDIT)
            previous_counts = last_audit.withColumnRenamed("bars_after", "bars").filter(
                "bars > 0"
            )
        else:
            previous_counts = self.bars().withColumn("bars", lit(1))
        counts = count_bars(previous_counts, removed, _flatten_documents(staged))
        table.note(AUDIT, counts.withColumn("version", lit(next_version)))
        table.properties["audited"] = next_version

    def _choose_layout(self, bars: DataFrame) -> set[str]:
        """Start monthly partitioning at the latest non-sparse month; return the bars' partitions."""
        counts_by_month = dict(
            bars.groupBy(month_number("timestamp")).count().collect()
        )
        min_count = max(counts_by_month.values(), default=0) / 100
        monthly_from = max(
            [
                0,
                *(
                    month
                    for month, count in counts_by_month.items()
                    if month and count >= min_count
                ),
            ]
        )
        self.table.properties["monthly_from"] = monthly_from
        self.table.partition = Periods("timestamp", monthly_from)
        return set(map(self.table.partition.label_of, counts_by_month))


def filter_by_symbols(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Filter stored bars to ``symbols``, using predicate pushdown to skip files where possible."""
    return join_lookup(
        push_down_key_filter(bars, symbols, "symbol"), symbols, ["symbol"], "semi"
    )


def _flatten_documents(documents: DataFrame) -> DataFrame:
    return flatten_bars(documents, fetch_precedence())
