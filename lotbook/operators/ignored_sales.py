"""Find sales against a closed average-cost position without scanning a history in a single task.

Whether a sale is ignored depends on all previously ignored sales. Let ``net`` be the unadjusted
running sum of all purchases and sales, and let ``spell`` identify an interval of consecutive
sales. The position is closed when ``net`` equals the current ``level``, the negated total of
shares ignored so far. If a sale brings ``net`` to that level, the remaining sales in its interval
are ignored and the interval's final (minimum) ``net`` becomes the new level.

Each interval therefore has at most one successor: the first later interval that reaches its
minimum ``net``. The intervals that actually ignore sales form a chain of successors from the start
of the history, which pointer doubling traverses in a logarithmic number of joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lotbook.operators.relational import join_null_safe, union_by_name
from lotbook.operators.skew import join_lookup, salted_join
from lotbook.operators.timeline import Timeline, running_min, running, total
from lotbook.schemas import SHARES_DECIMAL
from lotbook.session import materialize


def find_ignored_sales(trades: DataFrame, timeline: Timeline) -> DataFrame:
    """Return the block keys and ``shares`` of each ignored sale, given trades assigned to blocks."""
    keys = list(timeline.keys)
    running_totals = timeline.running(
        trades, net=total(col("shares")), spell=total((col("side") > 0).cast("int"))
    )
    # The level is never positive, so only sales with net <= 0 can close a position or be ignored.
    candidates = materialize(
        running_totals.filter((col("side") < 0) & (col("net") <= 0)).select(
            *timeline.block_keys, "spell", "net", "shares"
        )
    )
    # Interval 0 precedes the first purchase, so it starts with a closed position at level 0.
    roots = candidates.select(
        *keys,
        lit(0).cast("long").alias("spell"),
        lit(0).cast(SHARES_DECIMAL).alias("level")
    ).distinct()
    edges = _link_successors(
        union_by_name([candidates, roots.withColumnRenamed("level", "net")]), keys
    )
    reachable = _find_reachable_intervals(roots, edges, keys)
    ignored = join_lookup(
        candidates, reachable, [*keys, "spell"], "semi", col("net") < col("level")
    )
    return ignored.select(*timeline.block_keys, "shares")


def _link_successors(candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Link each interval to the next one that reaches its minimum ``net``, the successor's level."""
    minimums = candidates.groupBy(*keys, "spell").agg(F.min("net").alias("net"))
    # Scan intervals in reverse, each minimum ahead of its own sales, so it only matches later ones.
    events = union_by_name(
        [
            minimums.withColumn("is_dip", lit(False)),
            candidates.select(*keys, "spell", "net", lit(True).alias("is_dip")),
        ]
    ).withColumn("backwards", -col("spell"))
    linked = running(
        events,
        [*keys, "net"],
        ["backwards", "is_dip"],
        next_spell=running_min(when(col("is_dip"), col("spell"))),
    )
    return linked.filter(~col("is_dip") & col("next_spell").isNotNull()).select(
        *keys, "spell", "next_spell", col("net").alias("next_level")
    )


def _find_reachable_intervals(
    roots: DataFrame, edges: DataFrame, keys: list[str]
) -> DataFrame:
    """Return all intervals reachable from ``roots``, each with its starting level."""
    reachable, edges = roots, materialize(edges)
    while True:
        newly_reached = materialize(
            join_null_safe(reachable, edges, [*keys, "spell"]).select(
                *keys,
                col("next_spell").alias("spell"),
                col("next_level").alias("level")
            )
        )
        if newly_reached.isEmpty():
            return reachable
        reachable = reachable.unionByName(newly_reached)
        first_hop = edges.select(
            *keys, col("spell").alias("source"), col("next_spell").alias("spell")
        )
        edges = materialize(
            salted_join(first_hop, edges, [*keys, "spell"], "inner").select(
                *keys, col("source").alias("spell"), "next_spell", "next_level"
            )
        )
