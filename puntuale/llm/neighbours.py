"""Nearest neighbours by largest inner product, with neighbour graphs built by NN-descent and searched greedily.

Distinct vectors are dealt into shards of bounded size. In each shard a graph
grows from random links: every vector looks at the neighbours of its
neighbours, in both directions of the links, and keeps the best, until few
links change. A query enters every shard at scattered vectors and follows the
links of the best ones found so far, as long as these have links unseen. Spark
then merges the shards' answers.

After Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction
for generic similarity measures" (WWW 2011).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puntuale.session import run_folder

INDEX = "dims int, shard int, vectors binary, links binary, ids array<array<long>>"
FOUND = "query_no long, vec_id long, score double"


def _best(ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` best distinct ids of each row."""
    order = np.argsort(ids, axis=1, kind="stable")
    ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
    scores[:, 1:][ids[:, 1:] == ids[:, :-1]] = -np.inf
    top = np.argpartition(-scores, most - 1, axis=1)[:, :most]
    return np.take_along_axis(ids, top, 1), np.take_along_axis(scores, top, 1)


def _both_ways(links: np.ndarray, random: np.random.Generator, incoming: int) -> np.ndarray:
    """Each vector's links and up to ``incoming`` random ones of those that lead to it; gaps repeat its first link."""
    n, k = links.shape
    order = random.permutation(n * k)
    source, target = order // k, links.ravel()[order]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    turn = np.arange(n * k) - np.searchsorted(target, target)
    back = np.repeat(links[:, :1], incoming, axis=1)
    back[target[turn < incoming], turn[turn < incoming]] = source[turn < incoming]
    return np.concatenate([links, back], axis=1)


def neighbour_graph(vectors: np.ndarray, degree: int = 20, looked_at: int = 400, rounds: int = 12, settled: float = 0.02,
                    seed: int = 5) -> np.ndarray:
    """Links of every vector to ``degree`` others with a large inner product, then links that lead to it."""
    n, random = len(vectors), np.random.default_rng(seed)
    degree = min(degree, n - 1)
    if degree < 1:
        return np.zeros((n, 1), dtype=np.int32)
    links = (np.arange(n)[:, None] + random.integers(1, n, (n, degree))) % n
    scores = np.einsum("nd,nkd->nk", vectors, vectors[links])
    for _ in range(rounds):
        known, before, changed = _both_ways(links, random, degree // 2), links.copy(), 0
        for at in range(0, n, 512):
            rows = np.arange(at, min(n, at + 512))
            beyond = known[known[rows]].reshape(len(rows), -1)
            beyond = beyond[:, random.permutation(beyond.shape[1])[:looked_at]]
            fresh = np.einsum("nd,nkd->nk", vectors[rows], vectors[beyond])
            fresh[beyond == rows[:, None]] = -np.inf
            links[rows], scores[rows] = _best(np.concatenate([before[rows], beyond], axis=1),
                                              np.concatenate([scores[rows], fresh], axis=1), degree)
            changed += int((np.sort(links[rows], axis=1) != np.sort(before[rows], axis=1)).sum())
        if changed <= settled * links.size:
            break
    return _both_ways(links, random, degree).astype(np.int32)


def greedy_search(queries: np.ndarray, vectors: np.ndarray, links: np.ndarray, beam: int = 120, step: int = 8,
                  entries: int = 64) -> np.ndarray:
    """The ``beam`` best vectors found for each query, by following the links of the best not yet followed."""
    n, lines = len(vectors), np.arange(len(queries))[:, None]
    beam = min(beam, n)
    start = np.unique(np.linspace(0, n - 1, max(entries, beam)).astype(np.int64))
    found = np.repeat(start[None], len(queries), axis=0)
    scores = queries @ vectors[start].T
    followed, seen = np.zeros((len(queries), n), dtype=bool), np.zeros((len(queries), n), dtype=bool)
    seen[:, start] = True
    while True:
        waiting = np.where(followed[lines, found], -np.inf, scores)
        next_up = np.argpartition(-waiting, min(step, waiting.shape[1]) - 1, axis=1)[:, :step]
        live = np.take_along_axis(waiting, next_up, 1) > -np.inf
        if not live.any():
            return found
        centres = np.take_along_axis(found, next_up, 1)
        followed[lines, centres] = True
        beyond = links[centres].reshape(len(queries), -1).astype(np.int64)
        new = ~seen[lines, beyond] & np.repeat(live, links.shape[1], axis=1)
        seen[lines, beyond] = True
        fresh = np.full(beyond.shape, -np.inf, dtype=scores.dtype)
        row, column = np.nonzero(new)
        fresh[row, column] = np.einsum("nd,nd->n", queries[row], vectors[beyond[row, column]])
        found, scores = _best(np.concatenate([found, beyond], axis=1), np.concatenate([scores, fresh], axis=1), beam)
        # A place without a new vector holds one met before and is not followed again.
        followed[lines, np.where(scores > -np.inf, found, found[:, :1])] |= scores == -np.inf


def _usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows with an id and a vector of finite numbers that are not all zero."""
    values = F.col(vector)
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where(F.col("vec_id").isNotNull() & values.isNotNull()).where(finite & F.exists(values, lambda x: x != 0))
            .select(F.col("vec_id").cast("long").alias("vec_id"), values.cast("array<double>").alias("vector")))


def build_index(vectors: DataFrame, copies: int, shards: int) -> DataFrame:
    """One row per shard with its distinct vectors, their links, and up to ``copies`` smallest ids of each vector."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.array(rows["vector"].tolist())
        return pd.DataFrame({"dims": [int(rows["dims"].iloc[0])], "shard": [int(rows["shard"].iloc[0])],
                             "vectors": [values.tobytes()],
                             "links": [neighbour_graph(values.astype(np.float32)).tobytes()], "ids": [rows["ids"].tolist()]})

    turn = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = (vectors.withColumn("_turn", turn).where(F.col("_turn") <= copies)
                .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    return (distinct.withColumn("dims", F.size("vector")).withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
            .groupBy("dims", "shard").applyInPandas(build, INDEX))


def search(queries: DataFrame, index: DataFrame, most: int, shards: int, blocks: int) -> DataFrame:
    """``query_no, vec_id, score`` of the ``most`` nearest ids in each shard, for rows ``query_no, vector``."""
    def find(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        rows = [pd.DataFrame({"query_no": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"),
                              "score": pd.Series(dtype=float)})]
        if len(asked) and len(held):
            shard = held.iloc[0]
            vectors = np.frombuffer(shard["vectors"]).reshape(-1, shard["dims"])
            links = np.frombuffer(shard["links"], dtype=np.int32).reshape(len(vectors), -1)
            small = vectors.astype(np.float32)
            for at in range(0, len(asked), 256):
                part = asked.iloc[at:at + 256]
                wanted = np.array(part["vector"].tolist())
                for number, query, found in zip(part["query_no"], wanted, greedy_search(wanted.astype(np.float32), small, links)):
                    found = np.unique(found)
                    exact = (vectors[found] * query).sum(axis=1)
                    best = found[np.argsort(-exact, kind="stable")[:most]]
                    ids = np.concatenate([shard["ids"][i] for i in best])
                    score = np.repeat((vectors[best] * query).sum(axis=1), [len(shard["ids"][i]) for i in best])
                    top = np.lexsort((ids, -score))[:most]
                    rows.append(pd.DataFrame({"query_no": number, "vec_id": ids[top], "score": score[top]}))
        return pd.concat(rows, ignore_index=True)

    asked = (queries.withColumn("dims", F.size("vector")).withColumn("block", F.pmod("query_no", F.lit(blocks)))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    held = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    keys = ["dims", "shard", "block"]
    return asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(find, FOUND)


def nearest(embeddings: DataFrame, queries: DataFrame, most: int = 20, shard_vectors: int = 8192,
            block_queries: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``most`` nearest other rows found for each row of ``queries``.

    Both tables have ``vec_id`` and ``embedding``; queries are rows of ``embeddings``.
    Vectors that are null, all zero, or hold a null or non-finite number take no
    part; vectors only meet others of their length. Equal vectors are one
    vector of the graph, and equal scores go to the smaller id. Scores are exact, in double precision.
    """
    spark = embeddings.sparkSession
    folder = run_folder(spark, "neighbours")
    vectors, wanted = _usable(embeddings, "embedding"), _usable(queries, "embedding")
    shards = vectors.count() // shard_vectors + 1
    build_index(vectors, most + 1, shards).write.parquet(f"{folder}/index")
    distinct = wanted.groupBy("vector").agg(F.min("vec_id").alias("query_no"))
    distinct.write.parquet(f"{folder}/queries")
    distinct = spark.read.parquet(f"{folder}/queries")
    found = search(distinct, spark.read.parquet(f"{folder}/index"), most + 1, shards, distinct.count() // block_queries + 1)
    order = [F.desc("score"), F.col("vec_id")]
    merged = (found.withColumn("_rank", F.row_number().over(Window.partitionBy("query_no").orderBy(*order)))
              .where(F.col("_rank") <= most + 1).groupBy("query_no")
              .agg(F.collect_list(F.struct(F.col("score"), F.col("vec_id"))).alias("near")))
    near = F.slice(F.filter(F.array_sort("near", lambda a, b: F.when(a["score"] > b["score"], -1).when(a["score"] < b["score"], 1)
                                         .when(a["vec_id"] < b["vec_id"], -1).otherwise(1)),
                            lambda x: x["vec_id"] != F.col("query_id")), 1, most)
    return (wanted.join(distinct, "vector").select(F.col("vec_id").alias("query_id"), "query_no").join(merged, "query_no")
            .select("query_id", F.posexplode(near).alias("_place", "_near"))
            .select("query_id", (F.col("_place") + 1).cast("int").alias("rank"), "_near.vec_id", "_near.score"))
