"""Connected components by randomised contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointfold.llm.shuffles import join_skewed, settle


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Label each endpoint of the (`node`, `other`) edges with a `leader`, the representative node of its component.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours. This
    shrinks any graph, including long chains, by a constant factor, so the number of iterations is
    logarithmic in the size of the largest component and the data shrinks geometrically. Each iteration
    is materialised as a table.
    """
    both_directions = F.array(
        F.struct("node", "other"),
        F.struct(F.col("other").alias("node"), F.col("node").alias("other")),
    )
    edges_df = settle(
        input_edges_df.select(F.inline(both_directions)).distinct(), "edges"
    )
    mappings = []
    while not mappings or not edges_df.isEmpty():
        mappings.append(
            settle(_choose_representatives(edges_df, len(mappings)), "leaders")
        )
        for _ in ("one end", "the other end"):
            relabelled_df = join_skewed(
                edges_df, mappings[-1].drop("n"), ["node"], "other", counts=mappings[-1]
            )
            edges_df = relabelled_df.selectExpr("other AS node", "leader AS other")
        edges_df = settle(edges_df.filter("node != other").distinct(), "edges")

    leaders_df = mappings.pop().drop("n")
    for mapping_df in reversed(mappings):
        final_leaders_df = leaders_df.selectExpr(
            "node AS leader", "leader AS final_leader"
        )
        joined_df = join_skewed(
            mapping_df,
            final_leaders_df,
            ["leader"],
            "node",
            "left",
            counts=mapping_df.selectExpr("node AS leader", "n"),
        )
        leaders_df = joined_df.select(
            "node", F.coalesce("final_leader", "leader").alias("leader")
        )
    return leaders_df


def _choose_representatives(edges_df: DataFrame, iteration: int) -> DataFrame:
    def hash_node(node: Column | str) -> Column:
        return F.xxhash64(F.lit(iteration), node)

    candidate = F.when(
        hash_node("other") < hash_node("node"), F.col("other")
    ).otherwise(F.col("node"))
    return edges_df.groupBy("node").agg(
        F.min_by(candidate, hash_node(candidate)).alias("leader"),
        F.count("*").alias("n"),
    )
