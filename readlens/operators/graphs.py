"""Connected components of large sparse graphs with DataFrame joins.

Uses the alternating large-star / small-star algorithm (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014): every round is a
``groupBy`` and a join keyed by node, it needs O(log n) rounds, and it never
emits all pairs of a group, so a node with a huge neighbourhood costs work in
proportion to its degree only. Nodes are of any type whose order puts
the wanted label (the smallest node of the component) first. Each round's edges
are checkpointed to the shared checkpoint folder to cut the lineage, so a lost
executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readlens.plans.storage import ensure_checkpoint_dir

SPREAD = 64  # parts that a node's neighbours are dealt to


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def with_least(edges: DataFrame) -> DataFrame:
    """``edges`` with ``m``, the smallest ``dst`` of each ``src``.

    The neighbours of a node are dealt to ``SPREAD`` parts, and each part learns the node's minimum
    by itself, so those of a hub are spread over as many tasks.
    """
    dealt = edges.withColumn("_part", F.pmod(F.xxhash64("dst"), F.lit(SPREAD)))
    parts = dealt.groupBy("src", "_part").agg(F.min("dst").alias("_least"))
    least = parts.select("src", "_part", F.min("_least").over(Window.partitionBy("src")).alias("m"))
    return dealt.join(least, ["src", "_part"]).drop("_part")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of ``u`` to the minimum of ``u``'s neighbourhood."""
    return (
        with_least(_both_ways(edges))
        .where(F.col("dst") > F.col("src"))
        .withColumn("m", F.least("m", "src"))
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect ``u`` and its smaller-or-equal neighbours to the minimum of that set."""
    directed = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).where(F.col("src") != F.col("dst"))
    # The neighbour that is the minimum itself stands for ``u``.
    neighbour = F.when(F.col("dst") == F.col("m"), F.col("src")).otherwise(F.col("dst"))
    return with_least(directed).select(neighbour.alias("src"), F.col("m").alias("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst``. Returns
    ``node, component``. Isolated nodes label themselves.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    current = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct().checkpoint()
    count, converged = current.count(), False
    while not converged:
        after = _small_star(_large_star(current)).checkpoint()
        after_count = after.count()
        # Both sides are distinct: equal counts and no new edge mean equal edges.
        converged = after_count == count and after.join(current, ["src", "dst"], "left_anti").isEmpty()
        current, count = after, after_count
    # At convergence every component is a star around its smallest node.
    labels = current.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("component"))
    centres = current.select(F.col("dst").alias("src")).distinct().withColumn("component", F.col("src"))
    labelled = labels.unionByName(centres).groupBy("src").agg(F.min("component").alias("component"))
    return (
        nodes.select("node")
        .distinct()
        .join(labelled.withColumnRenamed("src", "node"), "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
