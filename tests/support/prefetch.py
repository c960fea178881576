"""Run a test module's queries concurrently, since a small query leaves most cores idle."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from lotbook.queries.catalogue import QUERIES


def prefetch_query_results(
    request: pytest.FixtureRequest, spark: SparkSession, snapshot_dir: str
) -> Iterator[dict[str, Future]]:
    """Yield Arrow result futures, keyed by the ``name`` parameter of the module's selected tests."""
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = [
        item.callspec.params["name"]
        for item in selected_tests
        if "name" in item.fixturenames
    ]

    def run_query(name: str):
        return QUERIES[name](spark, snapshot_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)
