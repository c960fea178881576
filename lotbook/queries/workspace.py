"""Shallow clones of a snapshot's stores, for running loads in isolation.

Cloning is cheap because a clone references the snapshot's files until a load replaces them.
"""

from lotbook.session import scratch_folder
from lotbook.sources.snapshot import Snapshot
from lotbook.sources.stores import (
    PriceStore,
    StoreLocations,
    ledger_table,
    master_table,
)


def copy_ledger(snapshot: Snapshot) -> str:
    """Create a shallow clone of the snapshot's ledger and return its location."""
    location = scratch_folder(snapshot.spark, "ledger")
    ledger_table(snapshot.spark, location).adopt(snapshot.path("ledger"))
    return location


def copy_master(snapshot: Snapshot) -> str:
    """Create a shallow clone of the snapshot's security master and return its location."""
    location = scratch_folder(snapshot.spark, "master")
    master_table(snapshot.spark, location).adopt(snapshot.path("securities"))
    return location


def copy_prices(snapshot: Snapshot) -> str:
    """Create a shallow clone of the snapshot's price store and return its location."""
    location = scratch_folder(snapshot.spark, "prices")
    PriceStore(snapshot.spark, location).adopt(snapshot.path("eod_prices"))
    return location


def copy_stores(snapshot: Snapshot) -> StoreLocations:
    """Create shallow clones of all three stores and return their locations."""
    return StoreLocations(
        copy_ledger(snapshot), copy_master(snapshot), copy_prices(snapshot)
    )
