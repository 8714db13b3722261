"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstar.llm.staging import stage


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first())


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it is connected to.

    ``links`` has integer columns ``a`` and ``b``; loops and repeats do no harm. Returns ``node``
    and ``component``, nothing for nodes without a link to another. Alternates between hanging
    each node's larger and its smaller neighbours on the smallest of them, which halves long
    chains, until only stars are left. Neighbourhoods are reduced to their minimum before the
    shuffle, so a node with very many links is no burden.
    """
    now = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    now = stage(now, "links")
    state = _state(now)
    while True:
        both = now.unionByName(now.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        large = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        large = large.where("node <> to").distinct()
        lowest = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(lowest, "node")
        hung = small.where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        now = stage(hung.unionByName(lowest.select("node", F.col("least").alias("to"))).distinct(), "links")
        before, state = state, _state(now)
        if state == before:
            return now.select("node", F.col("to").alias("component")).unionByName(
                now.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
            )
