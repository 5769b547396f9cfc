"""Group vectors around centroids, with a zone map over a space-filling curve.

Vectors are put in the order of a Hilbert curve and stored in blocks. Vectors of
a block lie near each other, so a box (the least and greatest value of each
component) says much about them. In every round the box's distance bounds leave
a few candidate centroids for the whole block; only these are compared with its
vectors. All arithmetic is in whole numbers, so results don't depend on how the
rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import map_pieces, stored

SCALE = 1024
BLOCK_ROWS = 128
# The curve runs through this many directions, each cut into 2^CURVE_BITS steps.
CURVE_AXES = 12
CURVE_BITS = 5
# Vectors that the curve's directions are fitted on. They only affect speed.
CURVE_SAMPLE = 2048
# Up to this size, sums of squared differences are exact in floating point.
_EXACT = 2.0 ** 21
_MOST = (1 << 63) - 1


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """floor(SCALE * x) of every component: floating point while sums of squares
    stay exact in it, else Python's whole numbers."""
    if np.abs(vectors).max(initial=0) < _EXACT / SCALE:
        return np.floor(vectors * SCALE)
    exact = [int(np.floor(x * SCALE)) if abs(x) < 2.0 ** 53 else int(x) * SCALE for x in vectors.ravel().tolist()]
    return np.array(exact, dtype=object).reshape(vectors.shape)


def curve_keys(steps: np.ndarray, bits: int) -> list[bytes]:
    """Places on a Hilbert curve of rows of coordinates from 0 to 2^bits - 1.

    From the top bit down, every axis is reflected or exchanged with the first one
    as the curve turns; what is left, taken bit by bit over all axes and decoded
    from Gray code, is the place.
    """
    axes = steps.astype(np.uint8).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = np.uint8((1 << bit) - 1)
        for number, axis in enumerate(axes):
            turned = (axis >> bit) & 1 == 1
            swapped = np.where(turned, 0, (axes[0] ^ axis) & low).astype(np.uint8)
            axes[0] ^= np.where(turned, low, swapped)
            if number:
                axis ^= swapped
    planes = np.concatenate([(axes >> bit) & 1 for bit in range(bits - 1, -1, -1)])
    return [row.tobytes() for row in np.packbits(np.bitwise_xor.accumulate(planes, axis=0).T, axis=1)]


@dataclass(frozen=True)
class Curve:
    """A cube around most vectors, along the directions in which they differ most.

    Places are computed in whole numbers, so that a repeated task gives the same ones.
    """

    directions: np.ndarray
    start: np.ndarray
    step: int

    @classmethod
    def fit(cls, sample: np.ndarray) -> Curve:
        rows = _clipped(sample)
        directions = np.linalg.svd(rows - rows.mean(axis=0), full_matrices=False)[2][:CURVE_AXES]
        directions = np.rint(directions.T * SCALE).astype(np.int64)
        along = rows @ directions
        reach = max(2 * along.std(axis=0).max(), 1)
        return cls(directions, np.floor(along.mean(axis=0) - reach).astype(np.int64),
                   int(np.ceil(2 * reach / (1 << CURVE_BITS))))

    def places(self, vectors: np.ndarray) -> list[bytes]:
        steps = (_clipped(vectors) @ self.directions - self.start) // self.step
        return curve_keys(np.clip(steps, 0, (1 << CURVE_BITS) - 1), CURVE_BITS)


def _clipped(vectors: np.ndarray) -> np.ndarray:
    return np.floor(np.clip(vectors, -_EXACT, _EXACT) * SCALE).astype(np.int64)


def _usable(table: DataFrame, id_column: str, vector_column: str, components: int) -> DataFrame:
    """vec_id and vector (bytes of doubles) of the vectors that take part."""
    def make():
        def read(rows: dict) -> dict:
            ids, vectors = [], []
            for vec_id, vector in zip(rows["vec_id"], rows["vector"]):
                if vector is None or len(vector) != components or None in vector:
                    continue
                values = np.array(vector, "<f8")
                if np.isfinite(values).all():
                    ids.append(vec_id)
                    vectors.append((values + 0.0).tobytes())
            return {"vec_id": ids, "vector": vectors}
        return read

    return map_pieces(table.select(F.col(id_column).cast("long").alias("vec_id"),
                                   F.col(vector_column).alias("vector")),
                      "vec_id long, vector binary", make)


def zone_map(vectors: DataFrame, components: int) -> DataFrame:
    """Blocks of neighbours on the curve: ids, vectors, and their box (low, high)."""
    sample = vectors.orderBy(F.xxhash64("vec_id", "vector")).select("vector").limit(CURVE_SAMPLE).collect()
    curve = Curve.fit(np.frombuffer(b"".join(r.vector for r in sample) or bytes(8 * components), "<f8")
                      .reshape(-1, components))

    def make_keys():
        def keys(rows: dict) -> dict:
            values = np.frombuffer(b"".join(rows["vector"]), "<f8").reshape(-1, components)
            return {"vec_id": rows["vec_id"], "vector": rows["vector"], "place": curve.places(values)}
        return keys

    schema = pa.schema([("ids", pa.list_(pa.int64())), ("vectors", pa.binary()), ("low", pa.binary()),
                        ("high", pa.binary())])

    def block(ids: list, rows: list[bytes]) -> pa.RecordBatch:
        values = np.frombuffer(b"".join(rows), "<f8").reshape(-1, components)
        return pa.RecordBatch.from_pylist([{
            "ids": ids, "vectors": values.tobytes(), "low": values.min(axis=0).tobytes(),
            "high": values.max(axis=0).tobytes()}], schema=schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = [], []
        for batch in batches:
            ids += batch["vec_id"].to_pylist()
            rows += batch["vector"].to_pylist()
            while len(ids) >= BLOCK_ROWS:
                yield block(ids[:BLOCK_ROWS], rows[:BLOCK_ROWS])
                ids, rows = ids[BLOCK_ROWS:], rows[BLOCK_ROWS:]
        if ids:
            yield block(ids, rows)

    # Equal vectors are told apart by their ids, so that many copies don't meet in one task.
    placed = map_pieces(vectors, "vec_id long, vector binary, place binary", make_keys)
    return (placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
            .mapInArrow(cut, "ids array<long>, vectors binary, low binary, high binary"))


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a vector within the box.

    The squared distances of a vector to two centroids differ by a linear function
    of the vector, so its greatest value over the box is found component by
    component. A centroid is left out if another is nearer to the whole box.
    """
    norms = (centroids ** 2).sum(axis=1)
    apart = centroids[None] - centroids[:, None]
    farther = 2 * np.maximum(low * apart, high * apart).sum(axis=2) + norms[:, None] - norms
    return np.flatnonzero(~(farther < 0).any(axis=0))


def nearest(vectors: np.ndarray, low: np.ndarray, high: np.ndarray,
            centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; ties go to the smaller number."""
    if vectors.dtype == object or np.abs(centroids).max(initial=0) >= _EXACT:
        vectors, low, high, centroids = (
            np.array([int(x) for x in side.ravel().tolist()], dtype=object).reshape(side.shape)
            for side in (vectors, low, high, centroids))
    else:
        centroids = centroids.astype(np.float64)
    possible = candidates(low, high, centroids)
    near = centroids[possible]
    if vectors.dtype == object:
        distances = np.stack([((vectors - c) ** 2).sum(axis=1) for c in near], axis=1)
    else:
        distances = (vectors ** 2).sum(axis=1)[:, None] - 2 * (vectors @ near.T) + (near ** 2).sum(axis=1)
    best = distances.argmin(axis=1)
    return possible[best], distances[np.arange(len(vectors)), best]


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple]:
    """ids, whole vectors, cluster and distance for each block of a batch."""
    for row in batch.to_pylist():
        vectors, low, high = (whole_numbers(np.frombuffer(row[c], "<f8").reshape(-1, centroids.shape[1]))
                              for c in ("vectors", "low", "high"))
        yield row["ids"], vectors, *nearest(vectors, low[0], high[0], centroids)


@dataclass(frozen=True)
class Clusters:
    """Final centroids (whole numbers), and the summed squared distances to each."""

    centroids: np.ndarray
    inertia: list[int]


def _totals(blocks: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Vectors, summed distance and summed components of each non-empty cluster.

    Every task hands on one row for each cluster, and these are added up on the
    cluster: the driver gets a row for each centroid. Sums of any size are kept
    as text."""
    schema = "cluster int, n long, inertia string, sums array<string>"
    arrow = pa.schema([("cluster", pa.int32()), ("n", pa.int64()), ("inertia", pa.string()),
                       ("sums", pa.list_(pa.string()))])

    def table(found: dict) -> dict:
        return {"cluster": list(found), "n": [n for n, _, _ in found.values()],
                "inertia": [str(i) for _, i, _ in found.values()],
                "sums": [[str(x) for x in s] for _, _, s in found.values()]}

    def add(found: dict, cluster: int, n: int, inertia: int, sums: list[int]) -> None:
        before = found.get(cluster, (0, 0, [0] * len(sums)))
        found[cluster] = (before[0] + n, before[1] + inertia, [a + b for a, b in zip(before[2], sums)])

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = {}
        for batch in batches:
            for _, vectors, cluster, distance in _assigned(batch, centroids):
                for number in np.unique(cluster).tolist():
                    own = cluster == number
                    add(found, number, int(own.sum()), int(distance[own].sum()),
                        [int(x) for x in vectors[own].sum(axis=0)])
        yield pa.RecordBatch.from_pydict(table(found), schema=arrow)

    def merge(rows: pa.Table) -> pa.Table:
        found: dict = {}
        for r in rows.to_pylist():
            add(found, r["cluster"], r["n"], int(r["inertia"]), [int(x) for x in r["sums"]])
        return pa.Table.from_pydict(table(found), schema=arrow)

    merged = blocks.mapInArrow(sum_up, schema).groupBy("cluster").applyInArrow(merge, schema)
    return {r.cluster: (r.n, int(r.inertia), [int(x) for x in r.sums]) for r in merged.collect()}


def _as_array(centroids: list[list[int]]) -> np.ndarray:
    return np.array(centroids, dtype=object)


def fit_clusters(blocks: DataFrame, start: np.ndarray, rounds: int) -> Clusters:
    """Move the centroids ``rounds`` times to the floor of their vectors' mean.
    A centroid without vectors stays where it is."""
    centroids = start
    for _ in range(rounds):
        totals = _totals(blocks, centroids)
        centroids = _as_array([[x // totals[k][0] for x in totals[k][2]] if k in totals else row.tolist()
                               for k, row in enumerate(centroids)])
    totals = _totals(blocks, centroids)
    return Clusters(centroids, [totals[k][1] if k in totals else 0 for k in range(len(centroids))])


def assign_clusters(blocks: DataFrame, clusters: Clusters) -> DataFrame:
    """vec_id, cluster and squared distance of every vector, with the sums and
    the centroid's digest. Figures beyond a long count as the largest one."""
    digests = [hashlib.sha256(",".join(str(int(x)) for x in row).encode()).hexdigest() for row in clusters.centroids]
    own = [min(i, _MOST) for i in clusters.inertia]
    schema = pa.schema([("vec_id", pa.int64()), ("cluster", pa.int32()), ("distance", pa.int64()),
                        ("cluster_inertia", pa.int64()), ("inertia", pa.int64()), ("centroid_sha256", pa.string())])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, cluster, distance in _assigned(batch, clusters.centroids):
                numbers = cluster.tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()),
                     pa.array([min(int(d), _MOST) for d in distance], pa.int64()),
                     pa.array([own[k] for k in numbers], pa.int64()),
                     pa.array([min(sum(clusters.inertia), _MOST)] * len(ids), pa.int64()),
                     pa.array([digests[k] for k in numbers], pa.string())], schema=schema)

    return blocks.mapInArrow(assign, "vec_id long, cluster int, distance long, cluster_inertia long, "
                                     "inertia long, centroid_sha256 string")


def cluster_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    components: int = 64, k: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Cluster all vectors of exactly ``components`` finite components.

    The first centroids are the ``k`` vectors whose id, after the seed and a
    colon, has the smallest SHA-256 digest (all, if there are fewer; those without
    an id come last). Repeated rows are vectors of their own. Without any usable
    vector the result is empty.
    """
    vectors = stored(_usable(table, id_column, vector_column, components), "vectors")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(digest.asc_nulls_last(), "vector").limit(k).collect()
    start = _as_array([whole_numbers(np.frombuffer(r.vector, "<f8")).tolist() for r in first]).reshape(-1, components)
    blocks = stored(zone_map(vectors, components), "vector-blocks")
    if not first:
        return assign_clusters(blocks, Clusters(start, []))
    return assign_clusters(blocks, fit_clusters(blocks, start, rounds))
