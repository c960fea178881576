"""Fixtures that exercise the large-corpus code paths with a small corpus."""

import pytest

from lotbook.llm.buckets import BUCKET_TEXT_BYTES
from lotbook.operators.skew import MAX_BROADCAST_BYTES, MIN_BLOCK_ROWS


@pytest.fixture(params=["roomy", "cramped"])
def any_room(request, settings) -> bool:
    """Run a test with default limits, then with no broadcasts and tiny buckets and batches."""
    settings({"spark.sql.shuffle.partitions": "3"})
    if request.param == "cramped":
        settings(
            {
                BUCKET_TEXT_BYTES: "16000",
                MAX_BROADCAST_BYTES: "0",
                MIN_BLOCK_ROWS: "20",
                "spark.sql.execution.arrow.maxRecordsPerBatch": "11",
            }
        )
    return request.param == "cramped"
