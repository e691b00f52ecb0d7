"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the least node reachable) for every node of ``links``, a table
    of two columns of the same type.

    Each round ties every node's larger neighbours, then its smaller ones, to the least
    neighbour, until nothing changes; that takes a number of rounds that grows with the
    logarithm of the nodes.  Minima are aggregated before the shuffle, so a node with very
    many links is no burden.  Links of a node with itself and repeated links do no harm.
    """
    a, b = links.columns
    now = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a != b").distinct(), "links")
    state = None
    while True:
        count = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if count == state or not count[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b")).distinct()
        state = count
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = stored(smaller.union(least).distinct(), "links")
