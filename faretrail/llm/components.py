"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.session import saved


def _joined_to_least(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links (node, near) with the least neighbour of each node; and that neighbour alone."""
    least = links.groupBy("node").agg(F.min("near").alias("least"))
    return links.join(least, "node"), least


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the least id reachable, for every id that a link (a, b) names.

    Rounds of two star steps: each node first sends its larger neighbours to its least one, then its
    smaller ones. The number of rounds grows with the logarithm of a component's size, a round never has
    more links than the last, and a node with very many neighbours is only ever aggregated or joined,
    never gathered. Links with a null end and links of an id to itself say nothing and are left out.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    stars, before = saved(stars, "links"), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = stars.selectExpr("u AS node", "v AS near").unionAll(stars.selectExpr("v AS node", "u AS near"))
        large, _ = _joined_to_least(both)
        large = large.where("near > node").select(F.col("near").alias("node"), F.least("node", "least").alias("near"))
        small, least = _joined_to_least(large.distinct())
        small = small.where("near <> least").selectExpr("near AS u", "least AS v")
        stars = saved(small.unionAll(least.selectExpr("node AS u", "least AS v")).distinct(), "links")
    roots = stars.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return stars.selectExpr("u AS id", "v AS component").unionAll(roots)
