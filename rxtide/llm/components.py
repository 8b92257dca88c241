"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step needs only the minimum neighbour of each node. High-degree nodes are salted, so no task holds their full
adjacency list. The edge count never grows, and every iteration is staged to shared storage.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxtide.functions.core import record
from rxtide.llm.salting import compute_group_sizes, salted_join, with_salt
from rxtide.workspace import materialize, stage


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column integer edge list with its ``component``, the smallest reachable node ID.

    Component roots are omitted. Edge direction, duplicate edges, self-loops and edges with null endpoints are ignored.
    """
    valid_pairs_df = pairs_df.toDF("one", "other").filter(
        F.col("one") != F.col("other")
    )
    edges_df = stage(
        valid_pairs_df.select(
            F.greatest("one", "other").alias("high"),
            F.least("one", "other").alias("low"),
        )
    )
    while True:
        nodes_df = materialize(_aggregate_neighbours(edges_df))
        # The graph has converged to a set of stars once every node with a smaller neighbour has only that neighbour.
        non_roots_df = nodes_df.filter(F.col("smallest") < F.col("node"))
        if non_roots_df.filter(F.col("smallest") < F.col("largest")).isEmpty():
            return non_roots_df.select("node", F.col("smallest").alias("component"))
        edges_df = stage(_small_star(_large_star(edges_df, nodes_df), nodes_df))


def _aggregate_neighbours(edges_df: DataFrame) -> DataFrame:
    high, low = F.col("high"), F.col("low")
    bidirectional_df = edges_df.select(
        F.inline(
            F.array(record(node=high, neighbour=low), record(node=low, neighbour=high))
        )
    )
    return compute_group_sizes(
        bidirectional_df,
        "node",
        smallest=F.min("neighbour"),
        largest=F.max("neighbour"),
    )


def _large_star(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = salted_join(
        edges_df, nodes_df.withColumnRenamed("node", "low"), "low", spread_by="high"
    )
    return joined_df.select(
        "high", F.least("low", "smallest").alias("low"), F.col("low").alias("handed_by")
    )


def _small_star(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them.

    High-degree nodes are processed per salt bucket, leaving them one edge per bucket for the next iteration.
    """
    salted_df = with_salt(
        edges_df, "high", "handed_by", nodes_df.withColumnRenamed("node", "high")
    ).repartition("high", "salt")
    low = F.col("low")
    min_neighbour = F.min("low").over(Window.partitionBy("high", "salt"))
    new_high = F.when(low == min_neighbour, F.col("high")).otherwise(low)
    return (
        salted_df.select("high", "salt", low)
        .distinct()
        .select(new_high.alias("high"), min_neighbour.alias("low"))
    )
