"""Rebuild and update the security master, and maintain its attribute history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lotbook.conventions import SINGAPORE, Conventions
from lotbook.operators.relational import get_latest_per_key, union_by_name
from lotbook.operators.responses import (
    FETCH_ORDER,
    MASTER_RANGE,
    decode_responses,
    get_rejected_responses,
)
from lotbook.operators.securities import (
    assign_security_keys,
    describe_securities,
    get_issued_keys,
    build_security_versions,
)
from lotbook.schemas import LONG, STRING, TIMESTAMP_NTZ, record
from lotbook.session import materialize
from lotbook.sources.stores import QUARANTINE, STORED_MASTER_SCHEMA, master_table
from lotbook.sources.table import Table

_REGISTRY_SCHEMA = record(
    STORED_MASTER_SCHEMA,
    fetched_at=TIMESTAMP_NTZ,
    payload_id=LONG,
    reject_reason=STRING,
)


def refresh_securities(
    payloads: DataFrame,
    ids: DataFrame,
    location: str,
    conventions: Conventions = SINGAPORE,
) -> Table:
    """Overwrite the security master at ``location`` with the latest attributes for ``ids``.

    Existing IDs keep their surrogate keys. IDs whose latest response is invalid or missing are
    removed and quarantined with a reject reason. A failed run leaves the existing master intact.
    """
    master = master_table(payloads.sparkSession, location)
    attributes = describe_securities(
        decode_responses(payloads, MASTER_RANGE), conventions
    )
    reject_reason = when(col("payload_id").isNull(), "no_response").otherwise(
        col("reject_reason")
    )
    candidates = materialize(
        ids.join(attributes, "requested_id", "left").withColumn(
            "reject_reason", reject_reason
        )
    )
    quarantine_ids(master, candidates)
    valid_securities = candidates.filter(col("reject_reason").isNull())
    master.replace(
        assign_security_keys(valid_securities, get_issued_keys(master.read()))
    )
    return master


def update_securities(
    payloads: DataFrame,
    ids: DataFrame,
    location: str,
    conventions: Conventions = SINGAPORE,
) -> None:
    """Incrementally update the master to match a full refresh over all responses so far.

    A registry table stores every surrogate key ever issued and the latest response per ID, valid
    or not, so an ID that is removed from the master and later restored keeps its original key.
    """
    master = master_table(payloads.sparkSession, location)
    registry = Table(payloads.sparkSession, f"{location}/register", _REGISTRY_SCHEMA)
    existing_records = registry.read()
    if not registry.version:
        existing_records = union_by_name(
            [existing_records, get_issued_keys(master.read())]
        )
    responses = materialize(decode_responses(payloads, MASTER_RANGE, ids))
    quarantine_ids(master, get_rejected_responses(responses, "session_problem"))

    has_response = col("payload_id").isNotNull()
    candidates = describe_securities(responses, conventions).unionByName(
        existing_records.filter(has_response).drop("sec_ik")
    )
    latest_records = assign_security_keys(
        get_latest_per_key(candidates, ["requested_id"], FETCH_ORDER), existing_records
    )
    registry.replace(latest_records.unionByName(existing_records.filter(~has_response)))
    master.replace(registry.read().filter(has_response & col("reject_reason").isNull()))


def quarantine_ids(master: Table, candidates: DataFrame) -> None:
    """Quarantine IDs that have a ``reject_reason``, with a reference to the rejected response."""
    rejected = candidates.filter(col("reject_reason").isNotNull())
    master.record(
        QUARANTINE,
        rejected.select("requested_id", *FETCH_ORDER, "reject_reason"),
        ["requested_id", "payload_id"],
        "fetched_at",
    )


def write_security_history(payloads: DataFrame, location: str) -> Table:
    """Rebuild the attribute history table (SCD Type 2) from all landed responses."""
    versions = build_security_versions(decode_responses(payloads, MASTER_RANGE))
    history = Table(payloads.sparkSession, location, versions.schema)
    history.replace(versions)
    return history
