"""Nearest neighbours by collision-counting hashing.

Vectors are projected on random lines, and each projection is a sorted array. For a query, a window centred
on its own projection opens in every array. A vector that lies in enough windows (a collision each) is
verified by its exact distance. Windows then widen by virtual rehashing - larger ones contain smaller ones, so only newly
covered places are counted - until the nearest verified vectors are closer than the radius that the windows
stand for. Base vectors are dealt to blocks; every block of queries meets every block of vectors, and the
nearest of all blocks are merged.
"""

from __future__ import annotations

from math import comb, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROJECTIONS = 40
#: Half width of a window in units of the radius; a vector at that radius is inside with probability INSIDE.
HALF_WIDTH = 1.4
INSIDE = erf(HALF_WIDTH / sqrt(2))
#: Chance that a vector within the radius collides too seldom to be verified.
MISSED = 0.02
GROWTH = 1.2
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 2_000


def least_collisions(projections: int = PROJECTIONS, missed: float = MISSED) -> int:
    """The largest threshold that vectors within the radius fail with probability of at most ``missed``."""
    below = 0.0
    for k in range(projections + 1):
        below += comb(projections, k) * INSIDE ** k * (1 - INSIDE) ** (projections - k)
        if below > missed:
            return k
    return projections


def nearest(ids: np.ndarray, base: np.ndarray, query_id: int, query: np.ndarray, lines: np.ndarray,
            order: np.ndarray, places: np.ndarray, k: int, collisions: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the ``k`` nearest vectors found for one query, ties to smaller ids.

    ``places`` are the sorted projections of ``base`` on each of ``lines``, ``order`` the vectors they belong to.
    """
    centre = lines @ query
    n = len(base)
    counts = np.zeros(n, dtype=np.int16)
    distance = np.full(n, np.inf)
    middle = np.array([np.searchsorted(p, c) for p, c in zip(places, centre)])
    low, high = middle.copy(), middle.copy()
    # start where windows hold about as many vectors as are asked for
    reach = np.minimum(middle + k, n - 1), np.maximum(middle - k, 0)
    line = np.arange(len(lines))
    radius = np.median(np.maximum(places[line, reach[0]] - centre, centre - places[line, reach[1]])) / HALF_WIDTH + 1e-12
    others = n - int((ids == query_id).sum())
    while True:
        for i in line:
            start = np.searchsorted(places[i], centre[i] - HALF_WIDTH * radius)
            end = np.searchsorted(places[i], centre[i] + HALF_WIDTH * radius, side="right")
            counts[order[i, start:low[i]]] += 1
            counts[order[i, high[i]:end]] += 1
            low[i], high[i] = min(start, low[i]), max(end, high[i])
        new = np.flatnonzero((counts >= collisions) & np.isinf(distance) & (ids != query_id))
        distance[new] = np.sqrt(((base[new] - query) ** 2).sum(axis=1))
        verified = np.flatnonzero(np.isfinite(distance))
        if len(verified) >= min(k, others):
            worst = np.partition(distance[verified], min(k, others) - 1)[min(k, others) - 1] if others else 0.0
            if worst <= radius or len(verified) == others:
                chosen = verified[distance[verified] <= worst]
                chosen = chosen[np.lexsort((ids[chosen], distance[chosen]))][:k]
                return ids[chosen], distance[chosen]
        radius *= GROWTH


def _search(k: int, projections: int, seed: int):
    collisions = least_collisions(projections)

    def search(key, base: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(base) and len(queries):
            vectors = np.stack(base["vector"].to_numpy()).astype(np.float64)
            ids = base["vec_id"].to_numpy()
            lines = np.random.default_rng(seed).standard_normal((projections, vectors.shape[1]))
            projected = lines @ vectors.T
            order = np.argsort(projected, axis=1)
            places = np.take_along_axis(projected, order, axis=1)
            for query_id, vector in zip(queries["vec_id"], queries["vector"]):
                near, score = nearest(ids, vectors, query_id, np.asarray(vector, dtype=np.float64), lines, order, places, k, collisions)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": near, "score": score}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return search


def usable(embedding: Column) -> Column:
    """Whether a vector is not null or zero and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return embedding.isNotNull() & F.coalesce(F.forall(embedding, finite) & F.exists(embedding, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, projections: int = PROJECTIONS,
                       block_vectors: int = BLOCK_VECTORS, block_queries: int = BLOCK_QUERIES, seed: int = 7) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean distance) of each query's ``k`` nearest.

    ``vectors`` has ``vec_id`` and ``embedding``. Unusable vectors and null ids take no part; of several vectors with one id the
    smallest counts. Vectors are compared with those of their own length only. Ties go to the smaller id.
    """
    usable_ones = (vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).groupBy("vec_id")
                   .agg(F.min("embedding").alias("vector")).withColumn("size", F.size("vector")))
    n = vectors.agg(F.count("*").alias("n"), F.count_if(is_query).alias("queries")).first()
    base_blocks, query_blocks = -(-n["n"] // block_vectors) or 1, -(-n["queries"] // block_queries) or 1
    all_blocks = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    base = usable_ones.select("size", own(base_blocks).alias("b"), all_blocks(query_blocks).alias("q"), "vec_id", "vector")
    queries = usable_ones.where(is_query).select("size", all_blocks(base_blocks).alias("b"), own(query_blocks).alias("q"), "vec_id", "vector")
    found = base.groupBy("size", "b", "q").cogroup(queries.groupBy("size", "b", "q")).applyInPandas(
        _search(k, projections, seed), "query_id long, vec_id long, score double")
    best = F.slice(F.sort_array(F.collect_list(F.struct("score", "vec_id"))), 1, k)  # k from each block
    return (found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best"))
            .select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"))
