"""A snapshot directory with one Parquet table per dataset: the stores and their pending input."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotbook import schemas
from lotbook.operators.bars import flatten_bars
from lotbook.operators.fx import FxRates
from lotbook.operators.relational import empty_dataframe
from lotbook.sources.filesystem import Folder


@dataclass(frozen=True)
class Snapshot:
    """Read-only access to ``<folder>/<table>.parquet``, with explicit schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    @cached_property
    def ledger(self) -> DataFrame:
        """Stored trades and dividends."""
        return self._read("ledger", schemas.LEDGER_SCHEMA)

    @cached_property
    def sheet(self) -> DataFrame:
        """Trade worksheet exports, with every cell as a string."""
        return self._read("ledger_raw", schemas.SHEET_SCHEMA)

    @cached_property
    def payloads(self) -> DataFrame:
        """Landed responses from the quote service."""
        return self._read("chart_payloads", schemas.PAYLOADS_SCHEMA)

    @cached_property
    def bar_documents(self) -> DataFrame:
        """Stored bars with nested metadata."""
        return self._read("eod_prices", schemas.BARS_SCHEMA)

    @cached_property
    def bars(self) -> DataFrame:
        """Stored bars with flattened metadata."""
        return flatten_bars(self.bar_documents)

    @cached_property
    def rates(self) -> FxRates:
        """Exchange rates extracted from the stored bars."""
        return FxRates.from_bars(self.bars)

    @cached_property
    def securities(self) -> DataFrame:
        """The stored security master."""
        return self._read("securities", schemas.SECURITIES_SCHEMA)

    @cached_property
    def refresh_requests(self) -> DataFrame:
        """The IDs for which an operator requested a full reload."""
        return self._read("refresh_requests", schemas.REFRESH_REQUESTS_SCHEMA)

    @cached_property
    def corporate_actions(self) -> DataFrame:
        """Stock split notices, or an empty DataFrame if this optional table is absent."""
        if not Folder(self.spark, self.folder).has("corporate_actions.parquet"):
            return empty_dataframe(self.spark, schemas.CORPORATE_ACTIONS_SCHEMA)
        return self._read("corporate_actions", schemas.CORPORATE_ACTIONS_SCHEMA)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
