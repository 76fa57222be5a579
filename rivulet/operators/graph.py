"""Iterative graph algorithms as DataFrame joins and aggregates.

Each round joins the edges with the current vertex values and aggregates by the other
endpoint.  The edges are stored once, hash-partitioned by the vertex they are joined on, so
a round shuffles values and map-side combined results but never the edges.  A hub vertex is
cut into pieces that lie in different partitions, and its value is sent to each of them.
Lineage is cut with ``checkpoint()`` into the session's shared checkpoint folder, so long
runs neither grow their plans nor start from scratch after a lost executor.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import shared_folder

#: A vertex with fewer edges is never cut.
PIECE_EDGES = 100_000


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stored_by(df: DataFrame, *keys: str) -> DataFrame:
    """A checkpoint hash-partitioned by ``keys`` that later joins on them use without a shuffle.

    Adaptive execution may merge partitions, after which Spark no longer knows how the
    checkpointed rows are laid out, so it is off while they are written.
    """
    conf, name = df.sparkSession.conf, "spark.sql.adaptive.enabled"
    before = conf.get(name)
    conf.set(name, "false")
    try:
        return df.repartition(_partitions(df), *keys).checkpoint()
    finally:
        conf.set(name, before)


@dataclass(frozen=True)
class SpreadEdges:
    """Edges partitioned by (``vertex``, piece), and the number of pieces of every hub."""

    vertex: str
    edges: DataFrame
    hubs: DataFrame

    def with_values(self, values: DataFrame) -> DataFrame:
        """The edges with the columns that ``values`` holds for their vertex."""
        pieces = F.sequence(F.lit(0), F.coalesce("pieces", F.lit(1)) - 1)
        sent = (values.join(F.broadcast(self.hubs), self.vertex, "left")
                      .withColumn("piece", F.explode(pieces)).drop("pieces"))
        return self.edges.join(sent, [self.vertex, "piece"])


def spread_edges(edges: DataFrame, vertex: str, other: str, piece_edges: int = PIECE_EDGES) -> SpreadEdges:
    """Lay out checkpointed ``edges`` for joins on ``vertex``.

    A piece holds at least a quarter of a partition's share of all edges, so there are at
    most four hubs per partition, few enough to send to every task.
    """
    size = max(piece_edges, edges.count() // (4 * _partitions(edges)) + 1)
    degrees = edges.groupBy(vertex).count().where(F.col("count") > size)
    hubs = degrees.select(vertex, F.ceil(F.col("count") / size).cast("int").alias("pieces")).checkpoint()
    piece = F.pmod(F.xxhash64(other), F.coalesce("pieces", F.lit(1))).cast("int")
    cut = edges.join(F.broadcast(hubs), vertex, "left").withColumn("piece", piece).drop("pieces")
    return SpreadEdges(vertex, stored_by(cut, vertex, "piece"), hubs)


def bipartite_components(edges: DataFrame, left: str, right: str, max_iterations: int = 100,
                         piece_edges: int = PIECE_EDGES) -> tuple[DataFrame, DataFrame]:
    """Connected components of a bipartite graph given as (left, right) edges.

    Every component is labelled with its least ``left`` node.  Labels spread by
    min-propagation over two hops per iteration; each node then also takes the
    label of its label (pointer jumping), so long chains shrink geometrically
    instead of one hop per round.  Iterates until no label changes.  Returns
    (left node, component) and (right node, component) tables.
    """
    shared_folder(edges.sparkSession)
    pairs = (edges.select(F.col(left).alias("l"), F.col(right).alias("r"))
                  .where(F.col("l").isNotNull() & F.col("r").isNotNull())
                  .distinct().checkpoint())
    by_left, by_right = (spread_edges(pairs, *ends, piece_edges) for ends in (("l", "r"), ("r", "l")))

    def least_of_left(labels: DataFrame) -> DataFrame:
        return by_left.with_values(labels).groupBy("r").agg(F.min("label").alias("label"))

    labels = stored_by(pairs.select("l").distinct().withColumn("label", F.col("l")), "l")
    for _ in range(max_iterations):
        hop = by_right.with_values(least_of_left(labels)).groupBy("l").agg(F.min("label").alias("label"))
        parents = hop.select(F.col("l").alias("p"), F.col("label").alias("plabel"))
        new_labels = stored_by(hop.join(parents, hop.label == parents.p, "left")
                                  .select("l", F.least("label", "plabel").alias("label")), "l")
        changed = (new_labels.alias("n").join(labels.alias("o"), "l")
                   .where(F.col("n.label") < F.col("o.label")).limit(1).count())
        labels = new_labels
        if changed == 0:
            break
    else:
        raise RuntimeError("components did not converge")
    return (labels.select(F.col("l").alias(left), "label"),
            least_of_left(labels).select(F.col("r").alias(right), "label"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iterations: int = 1000, piece_edges: int = PIECE_EDGES) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly over all nodes.

    ``nodes`` has column ``node``; ``edges`` has ``src``, ``dst``, ``weight`` (self
    loops already removed).  Iterates r = (1-d)/N + d * (P^T r + dangling/N) until the
    L1 change of one iteration is below ``tol``.  Each iteration is one join and
    aggregate, checkpointed, plus one small aggregate that yields the change and
    the next dangling mass.  Returns (node, rank).
    """
    shared_folder(nodes.sparkSession)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    flagged = stored_by(nodes.select("node").distinct()
                        .join(out_weight, F.col("node") == F.col("src"), "left")
                        .select("node", F.col("src").isNull().alias("dangling")), "node")
    n, n_dangling = flagged.agg(F.count(F.lit(1)), F.count(F.when(F.col("dangling"), 1))).first()
    if n == 0:
        return flagged.select("node", F.lit(None).cast("double").alias("rank"))
    transitions = spread_edges(edges.join(out_weight, "src").select(
        "src", "dst", (F.col("weight") / F.col("out_w")).alias("p")).checkpoint(), "src", "dst", piece_edges)
    teleport = (1.0 - damping) / n
    ranks = flagged.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    dangling_mass = n_dangling / n
    for _ in range(max_iterations):
        contrib = (transitions.with_values(ranks.select(F.col("node").alias("src"), "rank"))
                   .groupBy("dst").agg(F.sum(F.col("p") * F.col("rank")).alias("c")))
        updated = (flagged.join(contrib, F.col("node") == F.col("dst"), "left")
                   .select("node", "dangling", (F.lit(teleport) + F.lit(damping) * (
                       F.coalesce(F.col("c"), F.lit(0.0)) + F.lit(dangling_mass / n))).alias("rank"))
                   .checkpoint())
        delta, dangling_mass = (updated.join(ranks.select("node", F.col("rank").alias("old")), "node")
                                .agg(F.sum(F.abs(F.col("rank") - F.col("old"))),
                                     F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))),
                                                F.lit(0.0))).first())
        ranks = updated
        if delta < tol:
            break
    else:
        raise RuntimeError("pagerank did not converge")
    return ranks.select("node", "rank")
