"""Exact search of the highest inner products, by tiles.

Queries and candidates are dealt into blocks. For each pair of a query block
and a shard, one task multiplies small matrix tiles, keeps the best ``k`` of
every tile row, and returns the best ``k`` of the shard. Lists of a query then
merge in a tree, a few shards at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm.batches import map_pieces

SCALE = 64
QUERY_BLOCK = 16_384
SHARD_ROWS = 32_768
MERGED_AT_ONCE = 32
_TILE = (512, 4096)


def scaled_vectors(table: DataFrame, id_column: str = "vec_id",
                   vector_column: str = "embedding") -> DataFrame:
    """Rows with their vector as whole numbers floor(64 * x).

    They are kept as 64-bit floating point, which holds each of them exactly.
    Vectors that are null or hold null, NaN or infinite components are left
    out, as are those with components too large to be scaled (over 2^1018).
    """
    def make():
        def scale(rows: dict) -> dict:
            ids, vectors = [], []
            for vec_id, vector in zip(rows["vec_id"], rows["vector"]):
                if vec_id is None or vector is None or None in vector:
                    continue
                # Adding zero makes a negative zero positive, so equal vectors have equal bytes.
                whole = np.floor(SCALE * np.array(vector, np.float64)) + 0.0
                if np.isfinite(whole).all():
                    ids.append(vec_id)
                    vectors.append(whole.astype("<f8").tobytes())
            return {"vec_id": ids, "vector": vectors}
        return scale

    return map_pieces(table.select(F.col(id_column).cast("long").alias("vec_id"),
                                   F.col(vector_column).alias("vector")),
                      "vec_id long, vector binary", make)


def _exact_scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers of any size; those beyond a long count as the nearest one."""
    sizes = [np.abs(side).max(axis=1, initial=0) for side in (queries, rows)]
    small = [np.where(np.abs(side) < 2.0**62, side, 0).astype(np.int64) for side in (queries, rows)]
    scores = small[0] @ small[1].T
    with np.errstate(over="ignore"):
        large = (np.outer(*sizes) * rows.shape[1] >= 2.0**62) | (sizes[0][:, None] >= 2.0**62) | (sizes[1] >= 2.0**62)
    most = (1 << 63) - 1
    whole = [{k: [int(x) for x in side[k]] for k in np.flatnonzero(large.any(axis))}
             for axis, side in ((1, queries), (0, rows))]
    for q, r in np.argwhere(large).tolist():
        exact = sum(a * b for a, b in zip(whole[0][q], whole[1][r]))
        scores[q, r] = max(-most, min(most, exact))
    return scores


def _best_of_tile(queries: np.ndarray, rows: np.ndarray, own: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best ``k`` (query index, id, score); ``rows`` are in ascending order of id."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * rows.shape[1]
    if bound < 2.0**49:
        # Whole numbers below 2^53 stay exact in floating point, which is faster.
        scores = (queries @ rows.T).astype(np.int64)
    else:
        scores = _exact_scores(queries, rows)
    lowest = -(1 << 62)
    if bound < 2.0**49 and len(ids) <= 4096:
        place = (scores << 12) | (4095 - np.arange(len(ids)))
        place[own[:, None] == ids] = lowest
        best = np.argpartition(-place, min(k, len(ids)) - 1, axis=1)[:, :k]
        allowed = np.take_along_axis(place, best, 1) > lowest
    else:
        best = np.stack([np.lexsort((ids, -row, own_id == ids))[:k] for row, own_id in zip(scores, own)])
        allowed = ids[best] != own[:, None]
    q, column = np.nonzero(allowed)
    at = best[q, column]
    return q, ids[at], scores[q, at]


def _search_shard(tile: pa.Table, k: int) -> pa.Table:
    asks = tile["query_copy"].is_valid()
    queries, rows = tile.filter(asks), tile.filter(pc.invert(asks))
    found = []
    order = np.argsort(rows["vec_id"].to_numpy(), kind="stable")
    ids, vectors = rows["vec_id"].to_numpy()[order], rows["vector"].to_pylist()
    vectors = [vectors[i] for i in order]
    query_ids, query_vectors = queries["vec_id"].to_numpy(), queries["vector"].to_pylist()
    for size in {len(v) for v in query_vectors} & {len(v) for v in vectors}:
        q_at = np.array([i for i, v in enumerate(query_vectors) if len(v) == size])
        r_at = np.array([i for i, v in enumerate(vectors) if len(v) == size])
        q_all = np.frombuffer(b"".join(query_vectors[i] for i in q_at), "<f8").reshape(len(q_at), -1)
        r_all = np.frombuffer(b"".join(vectors[i] for i in r_at), "<f8").reshape(len(r_at), -1)
        for q in range(0, len(q_at), _TILE[0]):
            own = query_ids[q_at[q:q + _TILE[0]]]
            parts = [_best_of_tile(q_all[q:q + _TILE[0]], r_all[r:r + _TILE[1]], own,
                                   ids[r_at[r:r + _TILE[1]]], k)
                     for r in range(0, len(r_at), _TILE[1])]
            which, near, scores = (np.concatenate(c) for c in zip(*parts))
            order = np.lexsort((near, -scores, which))
            rank = np.arange(len(order)) - np.searchsorted(which[order], which[order])
            order = order[rank < k]
            found.append((q_at[q + which[order]], near[order], scores[order]))
    at, near, scores = ((np.concatenate(c) for c in zip(*found)) if found
                        else (np.zeros(0, np.int64),) * 3)
    return pa.table({"query_id": pa.array(query_ids[at], pa.int64()),
                     "query_copy": queries["query_copy"].take(pa.array(at)),
                     "shard": pa.array(np.full(len(at), tile["shard"][0].as_py()), pa.int32()),
                     "vec_id": pa.array(near, pa.int64()), "score": pa.array(scores, pa.int64())})


def top_inner_products(vectors: DataFrame, is_query: Callable, k: int = 20,
                       query_block: int = QUERY_BLOCK, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row.

    ``vectors`` has vec_id and vector from ``scaled_vectors``; ``is_query`` maps
    the id column to the condition that picks query rows. A query's own id is
    no candidate; ties go to the smaller id; fewer candidates give a shorter
    list. A score beyond a long counts as the nearest long. Vectors compare with
    those of equal length only. Equal query rows
    count once; query rows that share an id but not a vector each get a list,
    told apart by ``query_copy``.
    """
    rows = vectors.count()
    shards = max(1, -(-rows // shard_rows), min(16, rows // 512))
    queries = (vectors.where(is_query(F.col("vec_id"))).distinct()
               .withColumn("query_copy", F.xxhash64("vector")))
    blocks = max(1, -(-queries.count() // query_block))
    dealt = queries.withColumn("block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).cast("int"))
    every_shard = dealt.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    every_block = (vectors
                   .withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
                   .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    columns = ["block", "shard", "vec_id", "vector", "query_copy"]
    dealt_rows = every_block.withColumn("query_copy", F.lit(None).cast("long"))
    lists = (every_shard.select(columns).unionByName(dealt_rows.select(columns))
             .groupBy("block", "shard")
             .applyInArrow(lambda tile: _search_shard(tile, k),
                           "query_id long, query_copy long, shard int, vec_id long, score long"))
    while True:
        shards = -(-shards // MERGED_AT_ONCE)
        lists = lists.withColumn("shard", F.floor(F.col("shard") / MERGED_AT_ONCE).cast("int"))
        best = Window.partitionBy("query_id", "query_copy", "shard").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        if shards == 1:
            return lists.select("query_id", "rank", "vec_id", "score", "query_copy")
