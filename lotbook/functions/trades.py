"""Column expressions for the quantities and amounts of a ledger row.

``_qc`` amounts are in the row's quote currency and ``_gc`` amounts in the reporting currency.
Trade types are matched exactly, and null numbers are treated as zero. Static expressions are
cached because building one takes many calls into the JVM.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from lotbook.schemas import SHARES_DECIMAL

BUY, SELL, DIVIDEND = "Buy", "Sell", "Div"
TRADE_ORDER = ("date", "seq")
CURRENCY_SUFFIXES = ("qc", "gc")

# The smallest quantity that does not round to zero shares.
_MIN_QUANTITY = 5e-7
# At or above this quantity, summing shares could overflow the decimal type.
_QUANTITY_OVERFLOW_LIMIT = 1e26


def pairs(*names: str) -> list[str]:
    """Return the ``_qc`` and ``_gc`` column names for each amount."""
    return [f"{name}_{suffix}" for name in names for suffix in CURRENCY_SUFFIXES]


def zero_if_null(column: Column | str) -> Column:
    """Replace nulls with 0, preserving the numeric type."""
    return coalesce(column, lit(0))


@cache
def is_type(*trade_types: str) -> Column:
    """Check whether the row has one of the given trade types."""
    return col("type").isin(*trade_types)


@cache
def sign() -> Column:
    """Return 1 for a buy, -1 for a sell and 0 otherwise."""
    return when(is_type(BUY), 1).when(is_type(SELL), -1).otherwise(0)


@cache
def is_uncountable() -> Column:
    """Whether the row trades more shares than can be counted, as only a mistyped row does.

    Its ticker's holding and cost are unknown from that row on.
    """
    quantity = col("quantity")
    return is_type(BUY, SELL) & (
        (quantity >= _QUANTITY_OVERFLOW_LIMIT) | (quantity <= -_QUANTITY_OVERFLOW_LIMIT)
    )


@cache
def shares() -> Column:
    """Return the quantity as a six-place decimal for exact sums, or null on overflow."""
    return _cast_to_shares(zero_if_null("quantity"))


@cache
def signed_shares() -> Column:
    """Return the exact change in position, or null on overflow."""
    return _cast_to_shares(sign() * zero_if_null("quantity"))


@cache
def lot_shares() -> Column:
    """Like :func:`signed_shares`, but return 0 for rows that do not affect lots."""
    return _cast_to_shares(when(moves_lots(), sign() * col("quantity")).otherwise(0.0))


@cache
def share_price() -> Column:
    """Return the price, adjusted so that rounded shares times price equals the clean value."""
    rounding_factor = try_divide(col("quantity"), shares().cast("double"))
    return zero_if_null("price") * coalesce(rounding_factor, lit(1.0))


@cache
def moves_lots() -> Column:
    """Check whether the row opens or reduces lots: a buy or sell with a positive quantity."""
    return is_type(BUY, SELL) & (col("quantity") >= _MIN_QUANTITY)


@cache
def is_priced_trade() -> Column:
    """Check whether the row is a buy or sell with a positive quantity and price."""
    return is_type(BUY, SELL) & (col("quantity") > 0) & (col("price") > 0)


@cache
def clean_value() -> Column:
    """Return quantity times price, ignoring trade direction and fees."""
    return zero_if_null("quantity") * zero_if_null("price")


@cache
def dirty_value() -> Column:
    """Return the clean value plus fees, regardless of trade type."""
    return clean_value() + zero_if_null("fees")


def amount_for_type(trade_type: str, amount: Column) -> Column:
    """Return ``amount`` for rows of ``trade_type`` and 0 otherwise."""
    return when(is_type(trade_type), amount).otherwise(0.0)


@cache
def cashflow() -> Column:
    """Return net cash flow: -(value + fees) for buys, value - fees for sells, else value + fees."""
    return (
        when(is_type(BUY), 0.0 - dirty_value())
        .when(is_type(SELL), clean_value() - zero_if_null("fees"))
        .otherwise(dirty_value())
    )


def trade_amounts() -> dict[str, Column]:
    """Return trade amounts in both currencies, keyed by column name. Requires a ``to_sgd`` rate."""
    fx_rate = col("to_sgd")
    amounts = {"fees_gc": zero_if_null("fees") * fx_rate}
    for name, amount in (
        ("clean_value", clean_value()),
        ("dirty_value", dirty_value()),
        ("cashflow", cashflow()),
    ):
        amounts[f"{name}_qc"], amounts[f"{name}_gc"] = amount, amount * fx_rate
    for name, trade_type in (
        ("investment", BUY),
        ("divestment", SELL),
        ("income", DIVIDEND),
    ):
        for suffix in CURRENCY_SUFFIXES:
            amounts[f"{name}_{suffix}"] = amount_for_type(
                trade_type, amounts[f"dirty_value_{suffix}"]
            )
    return amounts


def _cast_to_shares(quantity: Column) -> Column:
    return when(F.abs(quantity) < _QUANTITY_OVERFLOW_LIMIT, quantity).cast(
        SHARES_DECIMAL
    )
