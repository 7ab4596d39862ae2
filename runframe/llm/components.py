"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node min aggregation and a join, so no single task collects all of a node's
edges. The number of steps scales with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from runframe.llm.corpus import materialize_and_clean_up
from runframe.operators.joins import join_details


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` in the (`left`, `right`) pairs to its component's minimum node, its `root`.

    Root nodes do not get an output row.
    """
    endpoints = greatest("left", "right").alias("high"), least("left", "right").alias(
        "low"
    )
    edges = materialize_and_clean_up(
        pairs.select(*endpoints).where(col("high") != col("low")).distinct(), "links"
    )
    while not _is_star_forest(edges):
        edges = materialize_and_clean_up(
            _small_star(_large_star(edges)).distinct(), "links"
        )
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_details(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_details(edges, _min_neighbours(edges, "high"), ["high"])
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("least").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.where((col("is_high") == 1) & (col("n") > 1)).isEmpty()
