"""Connected components of a document graph, computed with DataFrame joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickodds.operators.skew import join_skewed
from clickodds.sources.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``doc_id`` to its ``component_id``, the smallest id in its component.

    ``links`` is an edge list with two id columns. In each iteration, a document's parent is its
    smallest neighbour. The edge to the parent is redirected to the grandparent, and every other
    edge is redirected to the parents of its endpoints (Liu and Tarjan 2019). The edge count never
    grows, and path lengths halve.
    """
    src_col, dst_col = links.columns
    edges = materialize(
        links.filter(F.col(src_col) != F.col(dst_col)).select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
    )
    while True:
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
        joined = join_skewed(edges, parents, ["high"])
        joined = join_skewed(
            joined, parents.toDF("low", "beyond"), ["low"], "left", skewed_like=edges
        )
        new_src = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
            F.col("parent")
        )
        new_dst = F.coalesce("beyond", "low")
        has_moved = (new_src != F.col("high")) | (new_dst != F.col("low"))
        updated_edges = materialize(
            joined.filter(new_src != new_dst)
            .select(
                F.greatest(new_src, new_dst).alias("high"),
                F.least(new_src, new_dst).alias("low"),
                has_moved.alias("has_moved"),
            )
            .groupBy("high", "low")
            .agg(F.max("has_moved").alias("has_moved"))
        )
        edges = updated_edges.drop("has_moved")
        if not updated_edges.filter("has_moved").count():
            return edges.toDF("doc_id", "component_id")
