"""Connected components of a graph held as an edge DataFrame.

Alternates two steps until the edges are stars around the smallest node of
each component:

* large star: every node hands its larger neighbours to the smallest node it
  knows (itself included);
* small star: every node hands its smaller neighbours, and itself, to the
  smallest of them.

Both keep components intact and only ever replace a neighbour by a smaller
node, so the loop ends; there is no round limit that could cut a component
short.  In practice a handful of rounds is enough, also for long chains,
whose paths shrink by a factor each time.  A round is one aggregation and one
join for each step.  The aggregates are combined map-side, and their result
has one row for each node, so of a node with very many neighbours only the
edge side of the join is large, which adaptive execution splits.  Each round
is checkpointed once into the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firescope.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("dst", "src"))
    least = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
    return both.filter(F.col("dst") > F.col("src")).join(least, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(least, "src").filter(F.col("dst") != F.col("low")).select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.union(least.select("src", "low")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, node_col: str = "node") -> DataFrame:
    """Label every node with the smallest node of its component.

    `nodes` has one column `node_col`; `edges` has columns `src` and `dst` of
    the same type (either direction is enough).  Node values only need to be
    orderable and hashable (a struct works).  Returns (node_col, label).
    """
    checkpoint_root(nodes.sparkSession)
    stars = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")) \
        .filter(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    seen = None
    while True:
        mark = stars.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen, stars = mark, _small_star(_large_star(stars)).checkpoint(eager=True)
    labels = stars.select(F.col("src").alias(node_col), F.col("dst").alias("label"))
    return nodes.select(node_col).distinct().join(labels, node_col, "left").select(node_col, F.coalesce("label", node_col).alias("label"))
