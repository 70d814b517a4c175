"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from churn_spark.llm.tables import Checkpoint


def connected_components(edges_df: DataFrame) -> Checkpoint:
    """Return ``(node, component)`` for each node connected, directly or transitively, to a smaller node.

    ``edges_df`` has two integer columns, and a component's ID is its smallest node. Each step is a
    per-node min aggregation and a join, so adjacency lists are never materialised.
    """
    pairs_df = edges_df.toDF("a", "b").filter("a != b")
    oriented_df = pairs_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("component")
    )
    edges = Checkpoint(oriented_df.distinct())
    while True:
        min_neighbours = Checkpoint(
            edges.rows.groupBy(col("node").alias("of")).agg(
                F.min("component").alias("lowest")
            )
        )
        two_hop_df = edges.rows.join(
            min_neighbours.lookup, col("component") == col("of"), "left"
        )
        if (
            min_neighbours.count == edges.count
            and two_hop_df.filter("lowest IS NOT NULL").isEmpty()
        ):
            return edges
        large_star_edges = Checkpoint(
            two_hop_df.select(
                "node", coalesce("lowest", "component").alias("component")
            )
        )
        star_centres = Checkpoint(
            large_star_edges.rows.groupBy("node").agg(
                F.min("component").alias("centre")
            )
        )
        relinked_df = (
            large_star_edges.rows.join(star_centres.lookup, "node")
            .filter("component != centre")
            .select("component", "centre")
        )
        edges = Checkpoint(
            star_centres.rows.union(relinked_df).toDF("node", "component").distinct()
        )
