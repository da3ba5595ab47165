"""Graph algorithms over edge DataFrames, as iterative joins.

Each round is a join and an aggregation; the rounds' results are
checkpointed to the shared folder so lineage stays short and a lost
executor recomputes only the current round.  Only scalars (a row count,
a convergence measure) come back to the driver between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.joins import is_small
from contrail.session import cut_lineage


def _small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` in later joins when its size allows it."""
    return F.broadcast(df) if is_small(df) else df


def shortest_legs(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Fewest edges from each source to every node it reaches.

    ``edges`` has ``src`` and ``dst``; ``sources`` has ``origin``.
    Breadth-first search from all sources at once: each round extends the
    newest pairs by one edge and keeps the pairs not seen before.  Returns
    ``(origin, node, legs)`` without the sources themselves.
    """
    edges = _small(cut_lineage(edges.select("src", "dst").distinct()))
    seen = cut_lineage(sources.select("origin").distinct()
                       .select("origin", F.col("origin").alias("node"), F.lit(0).alias("legs")))
    frontier = seen
    legs = 0
    while True:
        legs += 1
        step = (frontier.join(edges, frontier.node == edges.src)
                .select("origin", F.col("dst").alias("node")).distinct()
                .join(seen, ["origin", "node"], "left_anti")
                .withColumn("legs", F.lit(legs)))
        step = cut_lineage(step)
        if step.isEmpty():
            break
        # A union of checkpointed levels: its plan stays shallow.
        seen = seen.unionByName(step)
        frontier = step
    return seen.filter(F.col("legs") > 0)


def _compose(a: DataFrame, b: DataFrame) -> DataFrame:
    """Two weighted edge tables in sequence: ``a`` then ``b``, weights multiplied."""
    left = a.select("src", F.col("dst").alias("mid"), F.col("p").alias("p1"))
    right = b.select(F.col("src").alias("mid"), "dst", F.col("p").alias("p2"))
    return (left.join(right, "mid").groupBy("src", "dst")
            .agg(F.sum(F.col("p1") * F.col("p2")).alias("p")))


def _spread(x: DataFrame, trans: DataFrame) -> DataFrame:
    """``x(src) * p(src, dst)`` per edge, keyed by ``dst``; summing gives ``M x``."""
    return (x.join(trans, x.node == trans.src)
            .select(F.col("dst").alias("node"), (F.col("x") * F.col("p")).alias("x")))


def _add(*vectors: DataFrame) -> DataFrame:
    out = vectors[0]
    for v in vectors[1:]:
        out = out.unionByName(v)
    return out.groupBy("node").agg(F.sum("x").alias("x"))


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85,
             tol: float = 5e-5, squarings: int = 1, check_every: int = 8) -> DataFrame:
    """PageRank with weighted edges and dangling mass spread evenly.

    ``edges`` has ``src``, ``dst`` and ``w``; ``nodes`` has ``node``.
    Because dangling nodes and teleports both spread over all nodes
    evenly, the scores are proportional to ``x = sum_j M^j u`` with
    ``u = 1/N`` and ``M = damping * H^T`` (H the out-weight-normalised
    edges, dangling rows left empty); the scores are ``x`` over its sum.
    With ``s = 2**squarings``, ``M^s`` is built by squaring the edge table
    and the rounds run ``x <- v + M^s x`` with ``v = u + Mu + ... +
    M^(s-1) u``, so each round advances ``s`` steps and shrinks the error
    by ``damping**s``.  One squaring (the default) joins the sparse edge
    table with itself, about edges times mean degree rows; squaring again
    would join a nearly dense table with itself, cubic in the node count.

    Convergence is looked at every ``check_every`` rounds, which shrink the error by
    ``q = damping**(s * check_every)``.  Every ``x`` is at least ``1/N``, so stopping when
    ``q/(1-q)`` times the change since the last look is at most ``tol / N`` bounds
    each score's relative error by ``tol``.
    """
    nodes = cut_lineage(nodes.select("node").distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("w_out"))
    step = cut_lineage(edges.join(out_w, "src")
                       .select("src", "dst", (F.lit(damping) * F.col("w") / F.col("w_out")).alias("p")))
    u = nodes.select("node", F.lit(1.0 / n).alias("x"))
    power = step
    for _ in range(squarings):
        power = _compose(power, power)
    power = cut_lineage(power)
    terms, term, small_step = [u], u, _small(step)
    for _ in range(2 ** squarings - 1):
        term = _add(_spread(term, small_step))
        terms.append(term)
    v = cut_lineage(_add(*terms))
    jump = _small(power)
    q = damping ** (2 ** squarings * check_every)
    x = v
    rounds = 0
    while True:
        prev = x
        for _ in range(check_every):
            x = _add(v, _spread(x, jump))
            rounds += 1
        x = cut_lineage(x)
        diff = (x.join(prev.withColumnRenamed("x", "x0"), "node")
                .agg(F.sum(F.abs(F.col("x") - F.col("x0")))).first()[0])
        if q / (1 - q) * diff <= tol / n:
            break
        if rounds >= 10_000:
            raise RuntimeError(f"PageRank has not converged after {rounds} rounds; allow a larger tol")
    total = x.agg(F.sum("x")).first()[0]
    return x.select("node", (F.col("x") / F.lit(total)).alias("score"))


def components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connected parts of an undirected graph, labelled by their smallest node.

    Min-label propagation: every round each node takes the smallest label
    among itself and its neighbours, until no label changes.
    """
    both = _small(cut_lineage(edges.select("src", "dst")
                       .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                       .filter(F.col("src") != F.col("dst")).distinct()))
    labels = cut_lineage(nodes.select("node").distinct().withColumn("label", F.col("node")))
    while True:
        offered = (labels.join(both, labels.node == both.src)
                   .select(F.col("dst").alias("node"), "label"))
        new = (labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label")))
        new = cut_lineage(new)
        changed = (new.join(labels.withColumnRenamed("label", "old"), "node")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "size")
