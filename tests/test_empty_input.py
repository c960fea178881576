"""Test that every query handles empty input tables."""

import pyarrow as pa
import pytest

from lotbook.queries.catalogue import QUERIES
from tests.support.build import write_snapshot
from tests.support.prefetch import prefetch_query_results

# The feed always includes the two FX pairs, and a global aggregate always returns one row.
EMPTY_INPUT_ROW_COUNTS = {"ticker_universe": 2, "latest_fx": 2, "ledger_date_bounds": 1}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    yield from prefetch_query_results(
        request, spark, write_snapshot(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(results, name):
    result = results[name].result()
    assert len(result) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert pa.null() not in result.schema.types
