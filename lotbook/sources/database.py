"""Read and write the ledger and the security master in a SQL database over JDBC.

Use this to migrate into the Parquet stores, or to publish from them. The JDBC driver jar must be
on Spark's classpath. Spark commits each partition separately, so unlike with the Parquet stores,
writes are not atomic and an interrupted write can leave partial data.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class DatabaseTable:
    """A SQL database table accessed over JDBC.

    Attributes:
        url: The JDBC URL.
        name: The table name, as the database expects it.
        options: Additional JDBC options, such as the user and password.
        connections: The maximum number of concurrent connections.
    """

    url: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read(
        self, spark: SparkSession, schema: StructType, id_column: str
    ) -> DataFrame:
        """Read the ``schema`` columns in parallel, range-partitioned on a numeric ``id_column``."""
        bounds_query = (
            f"SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {self.name}"
        )
        min_id, max_id = spark.read.load(
            format="jdbc", query=bounds_query, **self._connection
        ).first()
        df = spark.read.load(
            format="jdbc",
            dbtable=self.name,
            partitionColumn=id_column,
            lowerBound=min_id or 0,
            upperBound=(max_id or 0) + 1,
            **self._connection,
        )
        return df.select(*(col(f.name).cast(f.dataType).alias(f.name) for f in schema))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table using batch inserts."""
        df.write.save(
            format="jdbc", mode="append", dbtable=self.name, **self._connection
        )

    def reload(self, df: DataFrame) -> None:
        """Truncate the table and insert ``df``, preserving the table's indexes and grants."""
        df.write.save(
            format="jdbc",
            mode="overwrite",
            dbtable=self.name,
            truncate=True,
            **self._connection,
        )

    @property
    def _connection(self) -> dict:
        defaults = {"numPartitions": self.connections, "preferTimestampNTZ": True}
        return {"url": self.url, **defaults, **self.options}
