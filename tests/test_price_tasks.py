"""Adding price series increases the number of tasks, not the rows per task."""

import pytest
from pyspark.sql.functions import count, spark_partition_id

from lotbook.analytics.prices import rolling_price_statistics
from lotbook.session import TASK_ROWS
from tests.support.build import make_bar, make_flat_bars_df
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("series", [100, 400])
def test_partition_size_stays_bounded_as_series_count_grows(spark, settings, series):
    rows = [
        make_bar(day_num, 1.0 + day_num * i % 7, f"S{i}")
        for i in range(series)
        for day_num in range(25)
    ]
    bars_df = make_flat_bars_df(spark, rows)
    expected = rolling_price_statistics(bars_df).toArrow()

    settings({TASK_ROWS: "400"})
    statistics_df = rolling_price_statistics(bars_df)
    partition_sizes = (
        statistics_df.groupBy(spark_partition_id()).agg(count("high_52w")).collect()
    )
    assert max(size for _, size in partition_sizes) <= 2 * 400
    assert_same_rows(statistics_df, expected)
