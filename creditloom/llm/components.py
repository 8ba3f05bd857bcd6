"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.staging import checkpoint_stage


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node of an edge list with two ID columns.

    The root is the smallest ID in its component, and edges are directed from larger to smaller IDs.
    In each iteration, a node keeps only its smallest parent, attaches its other parents to that one
    (hooking), and then links to its grandparent (pointer jumping). The edge count never grows, and
    long paths halve in length. Join inputs are checkpointed so that Spark can split the skewed
    partition of a high-degree node.
    """
    endpoint_cols = edges_df.columns
    directed_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    parents_df = checkpoint_stage(
        directed_df.filter(F.col("node") != F.col("parent")).distinct()
    )
    while True:
        roots_df = checkpoint_stage(
            parents_df.groupBy("node").agg(F.min("parent").alias("root"))
        )
        needs_hooking = F.col("parent") != F.col("root")
        hooked_df = parents_df.join(roots_df, "node").select(
            F.when(needs_hooking, F.col("parent"))
            .otherwise(F.col("node"))
            .alias("node"),
            F.col("root").alias("parent"),
            needs_hooking.alias("moved"),
        )
        with_grandparent_df = hooked_df.join(
            roots_df.toDF("parent", "grandparent"), "parent", "left"
        )
        parents_df = checkpoint_stage(
            with_grandparent_df.groupBy(
                "node", F.coalesce("grandparent", "parent").alias("parent")
            ).agg(F.bool_or(F.col("moved") | F.isnotnull("grandparent")).alias("moved"))
        )
        if not parents_df.agg(F.bool_or("moved")).first()[0]:
            return roots_df
