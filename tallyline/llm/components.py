"""Connected components of an undirected graph held as a table of edges, of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import written


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node``, ``component_id``: the smallest node that can be reached, for each node of ``edges`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node links its larger neighbours to the smallest node it knows,
    then links itself and its smaller neighbours to the smallest. Each step keeps what is connected, and the number of
    rounds grows with the logarithm of the graph's size. A node with very many neighbours is reduced to one row per task
    before the shuffle, and its edges are joined in parts. Every round is written below ``folder``. Edges with a null
    end and self-links are ignored; no edges give no rows.
    """
    links = (edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct())
    links, before, turn = written(links, folder, "links-0"), None, 0
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.pmod(F.hash("u", "v"), F.lit(1 << 20)))).first()
        if state == before:
            return (links.select(F.col("u").alias("node"), F.col("v").alias("component_id"))
                    .union(links.select("v", "v").distinct()))
        before, turn = state, turn + 1
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # Every node's links to larger nodes now start from the smallest node it knew; its own link to that node is kept.
        large = large.union(least.where("u <> m").select("u", "m")).distinct()
        large = written(large, folder, f"links-{turn}-large")
        down = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(down, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        links = written(small.union(down.select("u", F.col("m").alias("v"))).distinct(), folder, f"links-{turn}")
