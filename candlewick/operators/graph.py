"""Currency conversion graphs: connected components and shortest hop counts.

Both are iterative joins over an edge table (label propagation and
breadth-first search).  Each round is one join and one aggregate; the number
of rounds is bounded by the graph's diameter, and lineage is cut with
``checkpoint()`` every round so long chains stay cheap to plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.session import work_dir


def pair_graph(pair_list: DataFrame, src: str = "from_currency", dst: str = "to_currency") -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) from a pair list; codes exactly as written, edges both ways."""
    nodes = (
        pair_list.select(F.col(src).alias("code"))
        .unionByName(pair_list.select(F.col(dst).alias("code")))
        .filter(F.col("code").isNotNull())
        .distinct()
    )
    both = pair_list.filter(F.col(src).isNotNull() & F.col(dst).isNotNull())
    edges = (
        both.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .unionByName(both.select(F.col(dst).alias("a"), F.col(src).alias("b")))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )
    return nodes, edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Each node with the smallest node reachable from it and its component's size.

    Min-label propagation: every round each node takes the smallest label
    among itself and its neighbours, until no label changes.
    """
    spark = nodes.sparkSession
    work_dir(spark)
    edges = edges.checkpoint()
    labels = nodes.select("code", F.col("code").alias("component")).checkpoint()
    while True:
        offered = edges.join(labels, edges["a"] == labels["code"]).select(F.col("b").alias("code"), "component")
        new = labels.unionByName(offered).groupBy("code").agg(F.min("component").alias("component")).checkpoint()
        changed = new.join(labels.withColumnRenamed("component", "_old"), "code").filter(F.col("component") != F.col("_old"))
        if changed.limit(1).count() == 0:
            labels = new
            break
        labels = new
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("code", "component", "component_size")


def hops_to(nodes: DataFrame, edges: DataFrame, target: str) -> DataFrame:
    """Fewest edges from each node to ``target``; null when unreachable or absent."""
    spark = nodes.sparkSession
    work_dir(spark)
    edges = edges.checkpoint()
    reached = nodes.filter(F.col("code") == target).select("code", F.lit(0).alias("hops")).checkpoint()
    frontier = reached
    depth = 0
    while frontier.limit(1).count() > 0:
        depth += 1
        step = frontier.join(edges, frontier["code"] == edges["a"]).select(F.col("b").alias("code")).distinct()
        fresh = step.join(reached, "code", "left_anti").withColumn("hops", F.lit(depth)).checkpoint()
        reached = reached.unionByName(fresh).checkpoint()
        frontier = fresh
    return nodes.join(reached, "code", "left").select("code", F.col("hops").cast("int"))
