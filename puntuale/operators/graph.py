"""Connected parts of the stop network, computed with the large-star / small-star algorithm.

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
alternating two local rewrites of the edge list converges in O(log^2 n)
rounds to one star per component, centred on its smallest node. Each round
is a few joins and aggregations over edges; no step gathers a component into
one task or emits all pairs of a neighbourhood. Each round's edges are
checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puntuale.session import checkpoint_root


def consecutive_stop_links(stop_times: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (every stop id) and undirected links between stops at consecutive sequences of a trip.

    Repeated rows add nothing; a trip's distinct sequence values are ordered
    and each is linked to the next.
    """
    visits = (stop_times.where(F.col("stop_id").isNotNull() & F.col("trip_id").isNotNull()
                               & F.col("stop_sequence").isNotNull())
              .select("trip_id", "stop_sequence", "stop_id").distinct())
    seqs = visits.select("trip_id", "stop_sequence").distinct()
    nxt = seqs.withColumn("next_sequence", F.lead("stop_sequence").over(
        Window.partitionBy("trip_id").orderBy("stop_sequence"))).where(F.col("next_sequence").isNotNull())
    a = visits.select("trip_id", "stop_sequence", F.col("stop_id").alias("src"))
    b = visits.select("trip_id", F.col("stop_sequence").alias("next_sequence"), F.col("stop_id").alias("dst"))
    links = nxt.join(a, ["trip_id", "stop_sequence"]).join(b, ["trip_id", "next_sequence"])
    edges = _normalise(links.select("src", "dst"))
    nodes = stop_times.where(F.col("stop_id").isNotNull()).select(F.col("stop_id").alias("node")).distinct()
    return nodes, edges


def _normalise(edges: DataFrame) -> DataFrame:
    """Edges as (hi, lo) with hi > lo, self-loops and duplicates removed."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every strictly larger neighbour of u to the smallest node of u's closed neighbourhood."""
    adj = _both_ways(edges)
    m = adj.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = adj.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    return _normalise(out)


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    m = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    out = edges.join(m, "hi").select(F.col("lo").alias("src"), F.col("m").alias("dst")).unionByName(
        m.select(F.col("hi").alias("src"), F.col("m").alias("dst")))
    return _normalise(out)


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a leaf to a centre: no node is both a ``hi`` and a ``lo``,
    and every ``hi`` has exactly one edge."""
    his = edges.groupBy("hi").agg(F.count(F.lit(1)).alias("_n"))
    if his.where(F.col("_n") > 1).limit(1).count():
        return False
    return edges.select(F.col("lo").alias("hi")).distinct().join(his, "hi").limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Per node: ``component``, the smallest node of its component, and ``component_size``."""
    checkpoint_root(edges.sparkSession)
    current = edges.checkpoint(eager=True)
    for _ in range(max_rounds):
        if _is_star_forest(current):
            break
        current = _small_star(_large_star(current)).checkpoint(eager=True)
    else:
        raise RuntimeError("connected components did not converge")
    centre = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    labelled = nodes.join(centre, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("node", "component", "component_size")


def stop_network_components(stop_times: DataFrame) -> DataFrame:
    """Each stop of the timetable with its network component and that component's size."""
    nodes, edges = consecutive_stop_links(stop_times)
    return connected_components(nodes, edges).withColumnRenamed("node", "stop_id")
