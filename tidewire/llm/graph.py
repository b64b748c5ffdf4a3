"""Connected components of an undirected graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node of its component.

    ``links`` has long columns ``a`` and ``b``; nulls and loops are ignored.
    Returns ``node`` and ``root`` for each node with a link to another node.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. The links stay
    as many as they were, and the rounds grow with the logarithm of the longest
    chain. Each round is stored on shared storage.
    """
    down = (F.col("a") != F.col("b")) & F.col("a").isNotNull() & F.col("b").isNotNull()
    links = links.where(down).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, seen = materialize(links, "links"), None
    while (state := _state(links)) != seen:
        seen = state
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        up = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("low"))
        rest = up.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialize(rest.union(lowest).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _state(links: DataFrame) -> tuple:
    """A count and an order-free checksum that change when the links do."""
    code = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(code), F.sum(F.shiftright(code, 32))).first())
