"""Connected components of a graph given as an edge list, by alternating stars.

Each round first links every vertex's larger neighbours to the smallest vertex around it,
then does the same with its smaller neighbours.  This keeps components connected and turns
each into a star around its smallest vertex.  The number of rounds stays within about the
square of the logarithm of the component size, and is a handful in practice, long chains
included.

A round is two grouped minimums, which Spark aggregates before it shuffles, each joined
back to the edges; a vertex with a huge number of neighbours never has to fit in a task.
Edges are checkpointed every round to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsift.session import scratch_root


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct (v, u) edges with v > u."""
    return edges.filter(F.col("v") > F.col("u")).distinct()


def _round(links: DataFrame) -> DataFrame:
    """One round over (v, u) links with v > u."""
    upward = links.select(F.col("u").alias("v"), F.col("v").alias("u"))
    least = links.unionByName(upward).groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
    links = _downward(upward.join(least, "v").select(F.col("u").alias("v"), F.col("m").alias("u")))
    least = links.groupBy("v").agg(F.min("u").alias("m"))
    others = links.join(least, "v").select(F.col("u").alias("v"), F.col("m").alias("u"))
    return _downward(others.unionByName(least.select("v", F.col("m").alias("u"))))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component) for every vertex of ``edges``; component is the smallest
    vertex of its connected group.  Vertices may be of any orderable type; edges with a
    null end are left out."""
    scratch_root(edges.sparkSession)
    ends = edges.filter(F.col(src).isNotNull() & F.col(dst).isNotNull())
    given = ends.select(F.greatest(src, dst).alias("v"), F.least(src, dst).alias("u")).distinct().checkpoint()
    lone = given.filter("v = u").select(F.col("v").alias("vertex"), F.col("v").alias("component"))
    links = given.filter("v > u")
    finished = links.isEmpty()
    while not finished:
        links = _round(links).checkpoint()
        # Done when every vertex is either a centre or the end of a single link.
        centres = links.select(F.col("u").alias("v")).distinct()
        finished = links.select("v").unionByName(centres).groupBy("v").count().filter("count > 1").isEmpty()
    ends = links.select(F.col("v").alias("vertex"), F.col("u").alias("component"))
    stars = ends.unionByName(ends.select(F.col("component").alias("vertex"), "component"))
    return stars.unionByName(lone).groupBy("vertex").agg(F.min("component").alias("component"))
