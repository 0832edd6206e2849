"""Cluster vectors around centroids exactly, in whole numbers, with the Shallot search.

Every vector remembers its nearest and its second-nearest centroid, an upper bound of its distance
to the first and a lower bound of its distance to all others. While the bounds are apart, the vector
isn't looked at. Otherwise the search begins at the closer of the two remembered centroids and goes
through that one's neighbours by distance; the ball they must lie in shrinks with every better
second-nearest centroid. Distances that decide are squared and compared as integers, and new
centroids come from exact sums, so the result is the same for any partitioning.

Vectors lie in blocks of some thousand, which stay cached between rounds. Only sums by centroid are
shuffled, and only centroids reach the driver. Blocks of a lost executor are made again from the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastemap.llm.blocks import table, written

#: Largest magnitude of a component as an integer: squared distances of up to 128 of them fit 64 bits.
LARGEST = 1 << 27

#: More than the rounding error of a bound, relative to its parts.
_PAD = 1e-12

_FAR = np.iinfo(np.int64).max

_STATE = {"points": np.int32, "near": np.int32, "second": np.int32, "upper": np.float64, "lower": np.float64}
_BLOCK = "ids binary, " + ", ".join(f"{name} binary" for name in _STATE) + ", sums array<bigint>"


def _whole(values: np.ndarray, scale: int) -> np.ndarray:
    """The components as integers: floor(scale * x)."""
    return np.clip(np.floor(values.astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int32)


def _squares(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each point to a centroid, or to its own one of as many."""
    apart = points.astype(np.int64) - centroids
    return np.einsum("ij,ij->i", apart, apart)


class Centroids:
    """The centroids of a round, how far each moved since the last one, and each one's neighbours by distance."""

    def __init__(self, places: np.ndarray, before: np.ndarray | None = None):
        self.places = places
        self.moved = np.zeros(len(places)) if before is None else np.sqrt(_squares(places, before))
        others = np.stack([np.sqrt(_squares(places, p)) for p in places])
        self.order = np.argsort(others, axis=1, kind="stable")
        self.gaps = np.take_along_axis(others, self.order, 1)
        np.fill_diagonal(others, np.inf)
        self.half = others.min(1) / 2
        most = np.argsort(self.moved)[::-1]
        self.others_moved = np.full(len(places), self.moved[most[0]])
        self.others_moved[most[0]] = self.moved[most[1]] if len(places) > 1 else 0

    def search(self, points: np.ndarray, near: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        """Bring the state of all points up to date, in place. Of equally near centroids the first counts."""
        upper[:] = (upper + self.moved[near]) * (1 + _PAD)
        lower[:] = lower * (1 - _PAD) - self.others_moved[near] * (1 + _PAD)
        half = self.half[near] * (1 - _PAD)
        open_ = np.flatnonzero(upper >= np.maximum(lower, half))
        square = _squares(points[open_], self.places[near[open_]])
        upper[open_] = np.sqrt(square) * (1 + _PAD)
        still = upper[open_] >= np.maximum(lower[open_], half[open_])
        open_, square = open_[still], square[still]
        if len(self.places) == 1:
            lower[open_] = np.inf
            return
        a, b = near[open_], second[open_]
        other = _squares(points[open_], self.places[b])
        closer = (other < square) | (other == square) & (b < a)
        a, b = np.where(closer, b, a), np.where(closer, a, b)
        square, other = np.where(closer, other, square), np.where(closer, square, other)
        for start in np.unique(a).tolist():
            mine = np.flatnonzero(a == start)
            self._scan(points[open_[mine]], start, mine, a, b, square, other)
        near[open_], second[open_] = a, b
        upper[open_], lower[open_] = np.sqrt(square) * (1 + _PAD), np.sqrt(other) * (1 - _PAD)

    def _scan(self, points: np.ndarray, start: int, mine: np.ndarray, a: np.ndarray, b: np.ndarray,
              square: np.ndarray, other: np.ndarray) -> None:
        """Search the neighbours of ``start`` for the points ``mine``, which are nearest to it so far."""
        known, radius = b[mine], np.sqrt(square[mine])
        left = np.arange(len(mine))
        for c, gap in zip(self.order[start].tolist(), self.gaps[start].tolist()):
            if c == start:
                continue
            left = left[gap * (1 - _PAD) <= (radius[left] + np.sqrt(other[mine[left]])) * (1 + _PAD)]
            if not len(left):
                break
            asked = left[known[left] != c]
            found, at = _squares(points[asked], self.places[c]), mine[asked]
            best = (found < square[at]) | (found == square[at]) & (c < a[at])
            next_best = ~best & (found < other[at])
            b[at[best]], other[at[best]] = a[at[best]], square[at[best]]
            a[at[best]], square[at[best]] = c, found[best]
            b[at[next_best]], other[at[next_best]] = c, found[next_best]


def _packed(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """Blocks of vectors as integers, each vector with bounds that say nothing yet."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            points = _whole(batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(n, dims), scale)
            made = {"points": points, "near": np.zeros(n), "second": np.ones(n), "upper": np.full(n, np.inf), "lower": np.zeros(n)}
            with pa.BufferOutputStream() as ids:
                with pa.ipc.new_stream(ids, pa.schema([batch.schema.field("id")])) as stream:
                    stream.write_batch(batch.select(["id"]))
                row = {"ids": [ids.getvalue().to_pybytes()]} | {k: [made[k].astype(t).tobytes()] for k, t in _STATE.items()}
            yield pa.record_batch({k: pa.array(v, pa.binary()) for k, v in row.items()} | {"sums": pa.nulls(1, pa.list_(pa.int64()))})

    return vectors.mapInArrow(pack, _BLOCK)


def _assigned(blocks: DataFrame, centroids: Centroids, dims: int) -> DataFrame:
    """Blocks after a round's search. ``sums`` holds, by centroid, the number of vectors and their sums by component."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                state = {k: np.frombuffer(row[k], t).copy() for k, t in _STATE.items()}
                state["points"] = state["points"].reshape(-1, dims)
                centroids.search(**state)
                sums = np.zeros((len(centroids.places), dims + 1), np.int64)
                for c in np.unique(state["near"]).tolist():
                    members = state["points"][state["near"] == c]
                    sums[c] = [len(members), *members.sum(0, dtype=np.int64)]
                out = {"ids": row["ids"]} | {k: v.tobytes() for k, v in state.items()}
                yield pa.record_batch({k: pa.array([v], pa.binary()) for k, v in out.items()}
                                      | {"sums": pa.array([sums.ravel()], pa.list_(pa.int64()))})

    return blocks.mapInArrow(search, _BLOCK)


def _moved(blocks: DataFrame, places: np.ndarray) -> np.ndarray:
    """The means of each centroid's vectors, rounded down; a centroid without vectors stays."""
    totals = blocks.select(F.posexplode("sums").alias("at", "part")).groupBy("at").agg(F.sum(F.col("part").cast("decimal(38,0)")))
    sums = {at: int(total) for at, total in totals.collect()}  # one number for each component of each centroid
    k, dims = places.shape
    rows = [[sums.get(c * (dims + 1) + i, 0) for i in range(dims + 1)] for c in range(k)]
    return np.array([[s // row[0] for s in row[1:]] if row[0] else old for row, old in zip(rows, places.tolist())], np.int64)


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3,
                    vec_id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to their nearest of ``k`` centroids after ``rounds`` moves of these.

    Components become integers, floor(scale * x); those beyond ``LARGEST`` count as that. Vectors of
    another length, or with a component that is null or not finite, are left out, and so are null
    vectors. The first centroids are the vectors whose ids have the smallest hashes (ties: the smaller
    vector); with fewer vectors than ``k`` there are as many centroids.

    Returns a table with id, cluster and distance (squared) of every vector kept, repeated ids
    included, and the centroids as integers.
    """
    spark, named = vectors.sparkSession, vectors.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    kept = named.where((F.size("vector") == dims) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = [row.vector for row in kept.orderBy(draw, "vector").limit(k).collect()]
    schema = T.StructType([named.schema["id"]]).add("cluster", "integer").add("distance", "long")
    if not first:
        return spark.createDataFrame([], schema), np.zeros((0, dims), np.int64)
    places = _whole(np.array(first), scale).astype(np.int64)
    centroids, blocks = Centroids(places), _packed(kept, dims, scale)
    for _ in range(rounds):
        before, blocks = blocks, _assigned(blocks, centroids, dims).persist(StorageLevel.MEMORY_AND_DISK)
        places = _moved(blocks, centroids.places)
        before.unpersist()
        centroids = Centroids(places, centroids.places)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                near = np.frombuffer(row["near"], np.int32)
                apart = _squares(np.frombuffer(row["points"], np.int32).reshape(-1, dims), places[near])
                ids = pa.ipc.open_stream(row["ids"]).read_all()["id"].combine_chunks()
                yield pa.record_batch({"id": ids, "cluster": pa.array(near), "distance": pa.array(apart)})

    found = written(_assigned(blocks, centroids, dims).mapInArrow(unpack, schema), "clusters")
    blocks.unpersist()
    return found, places


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of the embeddings of a data folder, with the inertia of each cluster and of all."""
    found, places = cluster_vectors(table(spark, data_dir, "embeddings"))
    inertia = dict(found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())  # one row a centroid
    digests = [hashlib.sha256(",".join(map(str, place)).encode()).hexdigest() for place in places.tolist()]
    rows = [(c, int(inertia.get(c, 0)), int(sum(inertia.values())), digest) for c, digest in enumerate(digests)]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (found.join(F.broadcast(about), "cluster")
            .select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
