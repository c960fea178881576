"""Each query matches its reference SQL on a sample snapshot with injected dirty data."""

import pytest

from lotbook.queries.catalogue import QUERIES
from lotbook.queries.check_sql import check_sql, has_check_sql
from tests.support.compare import assert_same_rows, run_sql
from tests.support.dirt import write_dirty_copy
from tests.support.prefetch import prefetch_query_results


@pytest.fixture(scope="module")
def dirty_snapshot(snapshot, tmp_path_factory):
    return write_dirty_copy(snapshot, tmp_path_factory.mktemp("dirty"))


@pytest.fixture(scope="module")
def results(request, spark, dirty_snapshot):
    yield from prefetch_query_results(request, spark, dirty_snapshot)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_check_sql(name)])
def test_query_matches_reference_sql(results, dirty_snapshot, name):
    expected = run_sql(check_sql(name), dirty_snapshot)
    assert len(expected) > 0
    assert_same_rows(results[name].result(), expected)
