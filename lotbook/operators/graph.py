"""Find the connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from lotbook.operators.skew import salted_join
from lotbook.session import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite ``(larger, smaller)`` edges until each node points to its component's smallest node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), which reduce path lengths geometrically.
    """
    larger = col("larger")
    smaller = col("smaller")
    while True:
        edges = materialize(edges.filter(larger != smaller).distinct())
        if _is_star_forest(edges):
            return edges
        # Large star: redirect each edge to the minimum neighbour of its smaller endpoint.
        min_neighbours = (
            edges.groupBy(larger).agg(F.min(smaller)).toDF("smaller", "lowest")
        )
        joined = salted_join(edges, min_neighbours, ["smaller"])
        edges = materialize(
            joined.select(larger, coalesce("lowest", smaller).alias("smaller"))
        )
        # Small star: connect each node and its smaller neighbours to their minimum.
        min_neighbours = edges.groupBy(larger).agg(F.min(smaller).alias("lowest"))
        edges = salted_join(edges, min_neighbours, ["larger"]).select(
            when(smaller == col("lowest"), larger).otherwise(smaller).alias("larger"),
            col("lowest").alias("smaller"),
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("smaller", "larger")).alias("is_larger", "node")
    )
    violates_star = (F.max("is_larger") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
