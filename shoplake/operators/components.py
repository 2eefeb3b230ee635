"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: columns ``node``, ``component``.

    ``links`` has two columns of one sortable type; nodes without a link to
    another node do not appear. Links to NULL or to the node itself are ignored.

    Every round hangs the larger neighbours of a node, then its smaller ones,
    under the smallest node it knows ("large star, small star"). Chains shrink
    by a constant factor per round, so a path of a million nodes settles in
    some twenty rounds, and no neighbour list is ever gathered in one place.
    It runs until nothing changes.
    """
    a, b = links.columns
    edges = materialize(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
    )
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(small.unionByName(low.withColumnRenamed("m", "v")).distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
