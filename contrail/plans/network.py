"""The route network: airports as nodes, flown routes as directed edges.

Nodes are the codes seen as a non-null origin or destination; an edge a→b
exists when some record flies a to b (a different from b), weighted by
the number of such records.  Codes are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators import graph, with_seq
from contrail.session import cut_lineage


def route_pairs(records: DataFrame) -> DataFrame:
    """Records per (origin, destination), nulls included, in the shared folder.

    One pass over the records (merged partially per task); the edges and
    the nodes are both read from this table, one row per pair.
    """
    return cut_lineage(records.groupBy("Origin", "Dest").agg(F.count(F.lit(1)).alias("w")))


def route_edges(pairs: DataFrame) -> DataFrame:
    """Directed edges ``(src, dst, w)``: routes between different airports."""
    return (pairs.filter(F.col("Origin").isNotNull() & F.col("Dest").isNotNull()
                         & (F.col("Origin") != F.col("Dest")))
            .select(F.col("Origin").alias("src"), F.col("Dest").alias("dst"), "w"))


def airports_seen(pairs: DataFrame) -> DataFrame:
    """Every code seen as a non-null origin or destination, as ``node``."""
    return (pairs.select(F.col("Origin").alias("node"))
            .unionByName(pairs.select(F.col("Dest").alias("node")))
            .filter(F.col("node").isNotNull()).distinct())


def reachable_airports(records: DataFrame, origin: str) -> DataFrame:
    """Airports reachable from ``origin``, with the fewest legs."""
    edges = route_edges(route_pairs(records))
    sources = edges.filter(F.col("src") == origin).select(F.col("src").alias("origin")).distinct()
    legs = graph.shortest_legs(edges, sources)
    return legs.select(F.col("node").alias("airport"), F.col("legs").cast("int").alias("legs"))


def route_min_stops(records: DataFrame) -> DataFrame:
    """Fewest legs between every ordered pair of connected airports."""
    edges = route_edges(route_pairs(records))
    sources = edges.select(F.col("src").alias("origin")).distinct()
    legs = graph.shortest_legs(edges, sources)
    return legs.select(F.col("origin").alias("from_airport"), F.col("node").alias("to_airport"),
                       F.col("legs").cast("int").alias("legs"))


def airport_rank(records: DataFrame) -> DataFrame:
    """PageRank of each airport, flights as edge weights, with its position."""
    pairs = route_pairs(records)
    scores = graph.pagerank(route_edges(pairs), airports_seen(pairs))
    ranked = with_seq(scores, [F.col("score").desc(), "node"], name="rank_pos")
    return ranked.select(F.col("node").alias("airport"), "score", "rank_pos")


def airport_components(records: DataFrame) -> DataFrame:
    """Connected parts of the network, ignoring direction."""
    pairs = route_pairs(records)
    parts = graph.components(route_edges(pairs), airports_seen(pairs))
    return parts.select(F.col("node").alias("airport"), "component", "size")


# Expected-result SQL (DuckDB, over the source tables as views) used to test the
# network jobs: shortest legs by a recursive breadth-first search.
_EDGES_SQL = """edges AS (SELECT DISTINCT Origin AS src, Dest AS dst FROM flight_records
  WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND Origin <> Dest)"""

ROUTE_MIN_STOPS_SQL = f"""
WITH RECURSIVE {_EDGES_SQL},
walk(from_airport, to_airport, legs) USING KEY (from_airport, to_airport) AS (
  SELECT src, dst, 1 FROM edges
  UNION
  SELECT w.from_airport, e.dst, w.legs + 1 FROM walk w JOIN edges e ON w.to_airport = e.src
  LEFT JOIN recurring.walk r ON r.from_airport = w.from_airport AND r.to_airport = e.dst
  WHERE r.legs IS NULL AND w.from_airport <> e.dst)
SELECT from_airport, to_airport, CAST(legs AS INT) AS legs FROM walk"""

BUSIEST_ORIGIN_REACH_SQL = f"""
SELECT to_airport AS airport, legs FROM ({ROUTE_MIN_STOPS_SQL})
WHERE from_airport = (SELECT Origin FROM flight_records WHERE Origin IS NOT NULL GROUP BY Origin
                      ORDER BY count(*) DESC, Origin LIMIT 1)"""
