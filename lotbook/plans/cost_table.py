"""A persisted table of running costs with incremental updates for backdated trades."""

from collections.abc import Iterable
from copy import copy

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, lpad, quarter, when, year

from lotbook.functions.trades import zero_if_null
from lotbook.operators.relational import get_latest_per_key
from lotbook.operators.running_costs import (
    RUNNING_COSTS_SCHEMA,
    get_first_arrivals,
    restate_costs,
    compute_running_costs,
)
from lotbook.schemas import BOOLEAN, LONG, record
from lotbook.session import materialize
from lotbook.sources.table import Table

_QUARTER_ENDS_LABEL = "ends"


class CostTable:
    """Running costs per ticker, partitioned by quarter, with a separate quarter-end partition.

    An update appends only the restated rows, under a new ``revision``. The table is compacted once
    superseded rows outnumber current rows.
    """

    def __init__(self, spark: SparkSession, location: str):
        partition = when(col("ends_quarter"), _QUARTER_ENDS_LABEL).otherwise(
            _quarter_label()
        )
        schema = record(RUNNING_COSTS_SCHEMA, revision=LONG)
        order = ("ticker", "date", "seq")
        self.table = Table(spark, location, schema, partition, order)

    def read(self) -> DataFrame:
        """Return the latest revision of each row."""
        rows = self.table.read()
        if self.table.properties.get("superseded"):
            rows = get_latest_per_key(rows, ["seq"], ["revision"])
        return rows.drop("revision")

    def post(self, trades: DataFrame, ends_only: bool = False) -> DataFrame:
        """Upsert ledger rows and return the new and restated rows.

        The update is idempotent and equivalent to a full recompute. Quarter partitions before that
        of the earliest trade are pruned. The task that computes a ticker's costs also writes its
        rows, and the result is read back from those files. With ``ends_only``, only quarter-end
        and undated rows are returned, which include each ticker's last row.
        """
        counts = self.table.properties
        write_metrics = Observation()

        def prepare_write(rows: DataFrame) -> DataFrame:
            return self._revised(rows).observe(write_metrics, count("*").alias("rows"))

        def filter_partitions(labels: Iterable[str]) -> list[str]:
            return [
                label
                for label in labels
                if not (ends_only and _is_quarter_label(label))
            ]

        if not self.table.version:
            self.table.replace(
                prepare_write(compute_running_costs(trades)),
                on_staged=lambda _: counts.update(
                    current=write_metrics.get["rows"], superseded=0
                ),
                grouped=True,
            )
            return self.table.read(filter_partitions(self.table.partitions)).drop(
                "revision"
            )
        first_arrivals = materialize(get_first_arrivals(trades))
        min_quarter, incoming_count = first_arrivals.agg(
            F.min(_quarter_label("first_arrival.date")), zero_if_null(F.sum("arrivals"))
        ).first()
        quarters = {
            label
            for label in self.table.partitions
            if min_quarter and label >= min_quarter
        }
        restated = restate_costs(
            self.table.read({_QUARTER_ENDS_LABEL, *quarters}), trades, first_arrivals
        )
        # The staged files have an extra column that is not visible to other readers of the table.
        staging_table = copy(self.table)
        staging_table.schema = record(self.table.schema, brought_forward=BOOLEAN)
        staged = staging_table.stage(prepare_write(restated), grouped=True)
        changed = staging_table.read_paths(
            {label: staged[label] for label in filter_partitions(staged)}
        )
        counts["current"] += incoming_count
        # On a replay, incoming rows also supersede existing rows, so always count at least one.
        counts["superseded"] += max(1, write_metrics.get["rows"] - incoming_count)
        self.table.append_staged(staged)
        if counts["superseded"] > counts["current"]:
            self.compact()
        return changed.filter(~col("brought_forward")).drop(
            "revision", "brought_forward"
        )

    def compact(self) -> None:
        """Rewrite the table without superseded rows."""
        current = materialize(self.read())
        self.table.properties.update(current=current.count(), superseded=0)
        self.table.replace(self._revised(current))

    def _revised(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("revision", lit(self.table.version).cast(LONG))


def post_trades(trades: DataFrame, location: str, ends_only: bool = False) -> DataFrame:
    """Post ledger rows to the cost table at ``location``; see :meth:`CostTable.post`."""
    return CostTable(trades.sparkSession, location).post(trades, ends_only)


def _quarter_label(date_col: str = "date") -> Column:
    return concat_ws("Q", lpad(year(date_col), 4, "0"), quarter(date_col))


def _is_quarter_label(label: str) -> bool:
    return label[0].isdigit()
