"""Registry of predefined queries, keyed by name."""

import inspect

from lotbook.queries import (
    accounts,
    ledger,
    market_data,
    markets,
    portfolio,
    stages,
    streams,
    trading,
)

QUERIES = {
    name: function
    for module in (
        accounts,
        ledger,
        market_data,
        markets,
        portfolio,
        stages,
        streams,
        trading,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
