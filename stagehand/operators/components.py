"""Connected components of a large link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each round hangs the larger neighbours of a node, then the smaller ones, on the
    smallest node around it, until every component is one star. The number of rounds
    grows with the logarithm of a component's length and no round makes more rows
    than there are links, so neither long chains nor hubs matter. Links with a null
    end are ignored; a node linked only to itself forms its own component.
    """
    ordered = links.where("a IS NOT NULL AND b IS NOT NULL").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    )
    edges = stored(ordered.distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(smallest, "u").where("v >= u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.distinct()
        centre = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(centre, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(smaller.unionByName(centre.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
        before = now
