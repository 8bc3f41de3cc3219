"""The completed-transfer network: connected components and PageRank, as iterative DataFrame jobs.

Both algorithms keep the graph as edge and node DataFrames and iterate joins and aggregations; every few
rounds the state is checkpointed to the shared checkpoint folder, which cuts the lineage and lets a lost
executor recover from the last checkpoint instead of from the first round.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root


def completed_transfers(events: DataFrame) -> DataFrame:
    """Every completed transfer whose two ids are present and not empty, with ``src`` (sender) and ``dst`` (receiver)."""
    return (events.where((F.col("payment_type") == "transfer") & (F.col("status") == "completed")
                         & F.col("customer_id").isNotNull() & (F.col("customer_id") != "")
                         & F.col("counterparty_id").isNotNull() & (F.col("counterparty_id") != ""))
            .withColumns({"src": F.col("customer_id"), "dst": F.col("counterparty_id")}))


def completed_transfer_pairs(events: DataFrame) -> DataFrame:
    """Sender and receiver of every completed transfer."""
    return completed_transfers(events).select("src", "dst")


def _nodes(pairs: DataFrame) -> DataFrame:
    return (pairs.select(F.col("src").alias("id")).unionByName(pairs.select(F.col("dst").alias("id")))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """For every node, link each larger neighbour to the smallest id of the node's neighbourhood."""
    both = edges.select(F.col("u").alias("node"), F.col("v").alias("nbr")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("u").alias("nbr")))
    smallest = both.groupBy("node").agg(F.least(F.min("nbr"), F.col("node")).alias("m"))
    return (edges.join(smallest, edges["v"] == smallest["node"])
            .select(F.col("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """For every node, link it and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    joined = edges.join(smallest, "u")
    return (joined.select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                          F.col("m").alias("v")).distinct())


def transfer_network_components(spark: SparkSession, events: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Group customers linked by completed transfers (direction ignored) into connected networks.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014) turn every component into a star around its smallest id in O(log n) rounds. Ids compare
    in code-point order. A customer on a self-transfer only forms its own component.
    """
    checkpoint_root(spark)
    pairs = completed_transfer_pairs(events)
    nodes = _nodes(pairs).persist(StorageLevel.MEMORY_AND_DISK)
    edges = (pairs.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct())
    edges = edges.checkpoint()
    n_edges = edges.count()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(edges)).checkpoint()
        n_next = nxt.count()
        # Both edge sets are distinct, so equal sizes and no new edge mean the stars have stopped changing.
        same = n_next == n_edges and nxt.join(edges, ["u", "v"], "left_anti").isEmpty()
        edges, n_edges = nxt, n_next
        if same:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = nodes.join(edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")), "id", "left")
    labels = labels.select(F.col("id").alias("customer_id"),
                           F.coalesce("component_id", "id").alias("component_id"))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    result = labels.join(sizes, "component_id").select("customer_id", "component_id", "component_size")
    return result


#: A node with more receivers than this has its edges dealt to several tasks.
HUB = 10_000


def transfer_pagerank(spark: SparkSession, events: DataFrame, damping: float = 0.85, tol: float = 1e-12,
                      max_iter: int = 1000, salts: int = 16) -> DataFrame:
    """PageRank of the directed completed-transfer graph (each distinct pair once, self-pairs included).

    Uniform teleport over all nodes; a node without outgoing edges spreads its rank uniformly. What is spread uniformly scales all
    ranks alike, so a rank is the node's share of all weights, where a weight is 1 plus what the senders pass on: ``damping`` times
    their weight over their out-degree. Each round passes on only what the round before added, between nodes that can pass it on in
    turn, until all additions together can't change any rank by more than ``tol``. One last pass over all edges then
    weighs every node, so most nodes and edges move once, not once a round.

    Edges are dealt out by (source, salt) once. The salt is a hash of the destination in ``[0, salts)`` for a hub and 0 for others,
    so a hub that sends to a third of all accounts is spread over ``salts`` tasks.
    """
    checkpoint_root(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = completed_transfer_pairs(events).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    nodes = _nodes(pairs).withColumnRenamed("id", "node").persist(StorageLevel.MEMORY_AND_DISK)
    kept = [pairs, nodes]
    try:
        n = nodes.count()
        if n == 0:
            return spark.createDataFrame([], "customer_id string, rank double")
        senders = (pairs.groupBy("src").agg((F.lit(damping) / F.count(F.lit(1))).alias("passed"),
                                            F.when(F.count(F.lit(1)) > HUB, salts).otherwise(1).alias("salts")))
        receivers = senders.select(F.col("src").alias("dst"), F.col("salts").alias("dst_salts"))
        edges = (pairs.join(senders, "src").withColumn("salt", F.pmod(F.xxhash64("dst"), F.col("salts"))).drop("salts")
                 .join(receivers, "dst", "left")
                 .repartition(n_parts, "src", "salt").sortWithinPartitions("src", "salt").persist(StorageLevel.MEMORY_AND_DISK))
        inner = edges.where("dst_salts IS NOT NULL").persist(StorageLevel.MEMORY_AND_DISK)
        kept += [edges, inner]

        def dealt(added: DataFrame) -> DataFrame:
            return added.select(F.col("node").alias("src"), "added",
                                F.explode(F.sequence(F.lit(0), F.col("salts") - 1).cast("array<bigint>")).alias("salt")).hint("merge")

        def summed(rows: DataFrame) -> DataFrame:
            return rows.groupBy("node", "salts").agg(F.sum("added").alias("added")).checkpoint()

        received = [F.col("dst").alias("node"), F.col("dst_salts").alias("salts")]
        added = summed(inner.select(*received, F.col("passed").alias("added")))
        additions = [added]
        for _ in range(max_iter):
            if (added.agg(F.sum("added")).first()[0] or 0.0) <= tol * n:
                break
            passed_on = inner.join(dealt(added), ["src", "salt"])
            added = summed(passed_on.select(*received, (F.col("passed") * F.col("added")).alias("added")))
            additions.append(added)
            if len(additions) == 16:
                additions = [summed(reduce(DataFrame.unionAll, additions))]
        else:
            raise RuntimeError(f"PageRank did not converge in {max_iter} iterations")
        weight = F.lit(1.0) + F.coalesce("added", F.lit(0.0))
        passed = (edges.join(dealt(summed(reduce(DataFrame.unionAll, additions))), ["src", "salt"], "left")
                  .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("passed") * weight).alias("added")))
        weights = nodes.join(passed, "node", "left").select("node", weight.alias("weight")).checkpoint()
    finally:
        for table in kept:
            table.unpersist()
    total = weights.agg(F.sum("weight")).first()[0]
    return weights.select(F.col("node").alias("customer_id"), (F.col("weight") / F.lit(total)).alias("rank"))
