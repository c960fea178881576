"""Reference per-lot cost basis calculation with exact share counts, plus edge-case ledgers."""

import math
import random
from collections import defaultdict
from fractions import Fraction

from tests.support.build import make_trade


def generate_edge_case_ledger(seed: int, rows: int = 1200) -> list[dict]:
    """Generate trades with tied dates, closed positions, oversells, liquidations and dirty data."""
    rng = random.Random(seed)
    ledger, positions = [], defaultdict(Fraction)
    for seq in range(1, rows + 1):
        ticker = rng.choice(["DEEP", "DEEP", "CHURN", "LATE", "SHORT", "WILD", "ODD"])
        trade_type = rng.choices(
            ["Buy", "Sell"], [1, 2] if ticker == "SHORT" else [3, 2]
        )[0]
        quantity = rng.choice([1] if ticker == "SHORT" else [0.1, 0.2, 0.3, 1, 2, 3, 7])
        row = make_trade(
            seq // 9,
            trade_type,
            quantity,
            rng.randint(1, 9999) / 100,
            rng.randint(0, 9),
            ticker,
        )
        if ticker == "WILD":
            row.update(type=rng.choice(["Buy", "Sell"]), quantity=rng.randint(1, 3))
        if ticker == "ODD" and rng.random() < 0.4:
            dirty_values = [
                ("type", "Div"),
                ("type", "buy"),
                ("quantity", 0),
                ("quantity", -2),
            ]
            dirty_values += [(name, None) for name in ("quantity", "price", "fees")]
            row.update([rng.choice(dirty_values)])
        row["currency"] = "EUR" if ticker == "ODD" and seq > rows * 0.7 else "USD"
        prevent_oversell = ticker in ("DEEP", "CHURN", "ODD") or (
            ticker == "LATE" and seq < rows / 2
        )
        if row["type"] == "Sell" and _get_quantity(row) > 0:
            if rng.random() < {"CHURN": 0.3, "DEEP": 0.01, "LATE": 0.05}.get(ticker, 0):
                row["quantity"] = float(positions[ticker] + 1)
            if prevent_oversell:
                row["quantity"] = float(min(_get_quantity(row), positions[ticker]))
        positions[ticker] += _get_signed_quantity(row)
        ledger.append({**row, "seq": seq * 2**31})
    rng.shuffle(ledger)
    return ledger


def group_by_ticker(ledger: list[dict]) -> list[list[dict]]:
    """Group rows by ticker, with each group sorted by date and seq."""
    by_ticker = defaultdict(list)
    for row in sorted(ledger, key=lambda row: (row["date"], row["seq"])):
        by_ticker[row["ticker"]].append(row)
    return list(by_ticker.values())


def match_lots(history: list[dict], method: str) -> tuple[dict, dict, dict]:
    """Return (local, SGD) costs by seq, matched shares by (sale, lot), and open shares by lot."""
    lots, costs, matches, is_invalid, has_fx_rates = [], {}, {}, False, True
    for row in history:
        delta, position = _get_signed_quantity(row), sum(shares for _, shares in lots)
        if delta > 0:
            lots.append((row, delta))
            has_fx_rates &= row["to_sgd"] is not None
        elif delta < 0 and method == "WEIGHTED_AVERAGE":
            is_invalid |= bool(lots) and position == 0
            lots = [
                (lot, shares * (position + delta) / position)
                for lot, shares in lots
                if position
            ]
        elif delta < 0:
            is_invalid |= position + delta < 0
            for index in (
                [] if is_invalid else range(len(lots))[:: -1 if method == "LIFO" else 1]
            ):
                lot, shares = lots[index]
                if matched_shares := min(shares, -delta):
                    matches[row["seq"], lot["seq"]] = float(matched_shares)
                    lots[index], delta = (
                        lot,
                        shares - matched_shares,
                    ), delta + matched_shares
        lots = [(lot, shares) for lot, shares in lots if shares]
        lot_costs = [
            (float(shares) * (lot["price"] or 0) + (lot["fees"] or 0), lot["to_sgd"])
            for lot, shares in lots
        ]
        costs[row["seq"]] = (
            None if is_invalid else math.fsum(cost for cost, _ in lot_costs),
            (
                None
                if is_invalid or not has_fx_rates
                else math.fsum(cost * rate for cost, rate in lot_costs)
            ),
        )
    return (
        costs,
        matches,
        {} if is_invalid else {lot["seq"]: float(shares) for lot, shares in lots},
    )


def _get_quantity(row: dict) -> Fraction:
    return Fraction(f"{row['quantity'] or 0:.6f}")


def _get_signed_quantity(row: dict) -> Fraction:
    return {"Buy": 1, "Sell": -1}.get(row["type"], 0) * max(_get_quantity(row), 0)
