"""Test the options passed to Spark's JDBC source. No database is started and the URL is fake."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from lotbook.schemas import LONG, DOUBLE, record
from lotbook.sources.database import DatabaseTable

TABLE = DatabaseTable("jdbc:example://db.invalid/books", "trades", connections=4)


@pytest.mark.parametrize(
    ("bounds", "expected"), [("3, 9", (3, 10)), ("NULL, NULL", (0, 1))]
)
def test_read_is_partitioned_by_id_range(spark, bounds, expected):
    load_results = [
        spark.sql(f"SELECT {bounds}"),
        spark.sql("SELECT 1.5 AS PRICE, 3 AS SEQ, 0 AS X"),
    ]
    with mock.patch.object(
        DataFrameReader, "load", side_effect=load_results
    ) as mock_load:
        df = TABLE.read(spark, record(seq=LONG, price=DOUBLE), "seq")
    options = mock_load.call_args.kwargs
    assert (options["lowerBound"], options["upperBound"]) == expected
    assert (options["partitionColumn"], options["numPartitions"]) == ("seq", 4)
    assert df.dtypes == [("seq", "bigint"), ("price", "double")]


def test_only_reload_truncates_table(spark):
    with mock.patch.object(DataFrameWriter, "save") as mock_save:
        TABLE.append(spark.range(1))
        TABLE.reload(spark.range(1))
    modes = [
        (call.kwargs["mode"], call.kwargs.get("truncate"))
        for call in mock_save.call_args_list
    ]
    assert modes == [("append", None), ("overwrite", True)]
