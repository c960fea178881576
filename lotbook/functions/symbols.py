"""Helpers for FX pair symbols."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, substring_index, when


def stored_symbol(quote_id: Column, fx_symbols: Mapping[str, str]) -> Column:
    """Map a quote id to its price store symbol: the alias for an FX pair, otherwise the id."""
    aliases = [when(quote_id == fx_id, symbol) for fx_id, symbol in fx_symbols.items()]
    return coalesce(*aliases, quote_id)


def base_currency(pair: Column | str) -> Column:
    """Return the base currency of an FX pair, e.g. USD for ``USD/SGD``."""
    return substring_index(pair, "/", 1)
