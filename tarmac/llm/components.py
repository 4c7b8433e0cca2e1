"""Connected components of a large graph of links, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tarmac.llm.frames import written


def _towards_lowest(links: DataFrame) -> DataFrame:
    """Link every higher neighbour of a node to the lowest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return (both.where("b > a").join(lowest, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _towards_lower(links: DataFrame) -> DataFrame:
    """Link the lower neighbours of a node, and the node itself, to the lowest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected(links: DataFrame) -> DataFrame:
    """The lowest node that each linked node can reach.

    ``links`` has two columns of comparable node ids, in any order and with repeats.  Returns
    ``node`` and ``root``, one row for every node but the roots themselves; a node linked to
    itself only has no row.  Links are re-hung below the lowest nodes until each component is a
    star, which takes about as many rounds as the logarithm of its width.  Every round is
    written to the shared scratch folder, and only its two checksums reach the driver.
    """
    first, second = links.columns
    stars = written(links.where(F.col(first) != F.col(second))
                    .select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
                    .distinct(), "links")
    before = None
    while True:
        seen = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == before or seen[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = seen
        stars = written(_towards_lower(_towards_lowest(stars)), "links")
