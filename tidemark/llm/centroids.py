"""K-means over whole-number vectors, with most centroids ruled out by an N-simplex projection.

Some starting centroids serve as pivots; they span a simplex of known side
lengths.  A vector's distances to the pivots are measured once and place it as
the apex over that simplex.  Between two apexes, the Euclidean distance is a
lower bound of the distance of the vectors, and with one apex mirrored at the
simplex it is an upper bound.  A centroid whose lower bound exceeds the smallest
upper bound can't be nearest; the others are compared exactly, in integers.

Each round is one pass over the stored vectors.  Tasks add up their vectors by
cluster, so only sums travel, and the Spark driver sees ``k`` centroids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.runtime import ship_package

#: Squared distances between components below this fit 64 bits for up to 64 components.
SAFE = 1 << 27
SUMS = "cluster int, vectors long, inertia string, sums array<string>"


def whole_numbers(vectors, scale: int = 1) -> np.ndarray:
    """``floor(scale * x)`` of each component, as Python integers where 64 bits might not do."""
    numbers = np.floor(np.asarray(vectors, np.float64) * scale)
    if not numbers.size or np.abs(numbers).max() < SAFE:
        return numbers.astype(np.int64)
    return np.array([[int(x) for x in row] for row in numbers], object)


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return ((vectors - point) ** 2).sum(axis=1)


class Simplex:
    """A simplex over pivots, and the place of other vectors above it.

    Pivots that lie in the space of the ones before them add nothing and are left out.
    """

    def __init__(self, candidates: np.ndarray, pivots: int):
        self.pivots, self.sides = candidates[:1], np.zeros((0, 0))
        for point in candidates[1:]:
            if len(self.pivots) == pivots:
                break
            apex = self.apexes(point[None])[0]
            if apex[-1] > 1e-3 * np.linalg.norm(apex):
                below = np.hstack([self.sides, np.zeros((len(self.sides), 1))])
                self.pivots, self.sides = np.vstack([self.pivots, point]), np.vstack([below, apex])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates within the simplex's space and, last, the height above it."""
        squares = np.column_stack([squared_distances(vectors, p) for p in self.pivots]).astype(np.float64)
        across = (squares[:, :1] + (self.sides ** 2).sum(axis=1) - squares[:, 1:]) / 2
        inside = np.linalg.solve(self.sides, across.T).T if len(self.sides) else across
        height = np.sqrt(np.maximum(squares[:, 0] - (inside ** 2).sum(axis=1), 0))
        return np.column_stack([inside, height])


def possible(apexes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Which centroids the bounds leave as the nearest one, per vector."""
    sizes = (apexes ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1)
    lower = sizes - 2 * apexes @ centres.T
    upper = lower + 4 * apexes[:, -1:] * centres[:, -1]
    # The allowance covers rounding in both bounds.
    return ~(lower > upper.min(axis=1, keepdims=True) + 1e-6 * sizes)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray,
            simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equal ones, the first."""
    open_ = possible(apexes, simplex.apexes(centroids))
    cluster = np.full(len(vectors), -1)
    distance = np.zeros(len(vectors), vectors.dtype if centroids.dtype != object else object)
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero(open_[:, c])
        d = squared_distances(vectors[rows], centroid)
        closer = (cluster[rows] < 0) | (d < distance[rows])
        cluster[rows[closer]], distance[rows[closer]] = c, d[closer]
    return cluster, distance


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _added(parts: pd.DataFrame) -> pd.DataFrame:
    """One row for the sums of one cluster; Python integers keep them exact."""
    sums = [str(sum(map(int, column))) for column in zip(*parts["sums"])]
    return pd.DataFrame({"cluster": parts["cluster"].iloc[:1], "vectors": parts["vectors"].sum(),
                         "inertia": str(sum(map(int, parts["inertia"]))), "sums": [sums]})


def _cluster_sums(placed: DataFrame, centroids: np.ndarray, simplex: Simplex, scale: int) -> list:
    """Vectors, inertia and component sums of every non-empty cluster."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, inertia = [0] * len(centroids), [0] * len(centroids)
        sums = [np.zeros(centroids.shape[1], object) for _ in centroids]
        for batch in batches:
            if not len(batch):
                continue
            vectors = whole_numbers(_matrix(batch["vector"]), scale)
            cluster, distance = nearest(vectors, _matrix(batch["apex"]), centroids, simplex)
            for c in np.unique(cluster):
                own = cluster == c
                count[c] += int(own.sum())
                inertia[c] += sum(map(int, distance[own]))
                sums[c] = sums[c] + vectors[own].sum(axis=0)
        rows = [{"cluster": c, "vectors": n, "inertia": str(inertia[c]), "sums": [str(int(s)) for s in sums[c]]}
                for c, n in enumerate(count) if n]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("cluster", pa.int32()), ("vectors", pa.int64()), ("inertia", pa.string()),
            ("sums", pa.list_(pa.string()))]))

    parts = placed.select("vector", "apex").mapInArrow(add, SUMS)
    return parts.groupBy("cluster").applyInPandas(_added, SUMS).collect()


def cluster_vectors(spark: SparkSession, vectors: DataFrame, start_order, k: int = 8, rounds: int = 10,
                    dimensions: int = 64, scale: int = 1024, pivots: int = 6,
                    vector_col: str = "embedding") -> DataFrame:
    """The usable rows of ``vectors`` with cluster, distance, cluster_inertia, inertia and centroid.

    Usable vectors have ``dimensions`` components, none null or non-finite; each
    becomes ``floor(scale * x)``.  The first ``k`` of them by the column
    ``start_order`` (ties: by vector) are the starting centroids; fewer rows give
    fewer clusters, and none give an empty result.  Repeated rows count each
    time.  ``rounds`` times, every vector joins its nearest centroid (squared
    distance; ties: the smaller number), and every non-empty centroid becomes the
    floor of its vectors' mean.  Inertia is the sum of distances.  Distances and
    inertia beyond 64 bits are null; the clusters are exact even then.  The
    centroid's components are written as strings, since they may be longer too.
    Columns of these names in ``vectors`` are replaced.
    """
    ship_package(spark)
    added = ["cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    kept = [c for c in vectors.columns if c not in added]
    odd = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.filter((F.size(vector_col) == dimensions) & ~odd)
    first = usable.select(F.col(vector_col).alias("v")).orderBy(start_order.asc_nulls_last(), "v").limit(k).collect()
    if not first:
        none = "cluster int, distance long, cluster_inertia long, inertia long, centroid array<string>"
        return usable.select(*kept, F.from_json(F.lit("{}"), none).alias("__none")).select(*kept, "__none.*")
    centroids = whole_numbers([row.v for row in first], scale)
    simplex = Simplex(centroids, pivots)

    def place(column: pa.Array) -> pa.Array:
        return pa.array(list(simplex.apexes(whole_numbers(_matrix(column), scale))), pa.list_(pa.float64()))

    apex = F.arrow_udf(place, "array<double>").asNondeterministic()
    row = F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row")
    placed = stored(spark, usable.select(row, F.col(vector_col).alias("vector"))
                    .withColumn("apex", apex("vector")), "apexes")
    for _ in range(rounds):
        for own in _cluster_sums(placed, centroids, simplex, scale):
            mean = [int(s) // own.vectors for s in own.sums]
            if max(map(abs, mean)) >= SAFE:
                centroids = centroids.astype(object)
            centroids[own.cluster] = mean
    inertia = {own.cluster: int(own.inertia) for own in _cluster_sums(placed, centroids, simplex, scale)}

    def assign(vector: pa.Array, apexes: pa.Array) -> pa.Array:
        cluster, distance = nearest(whole_numbers(_matrix(vector), scale), _matrix(apexes), centroids, simplex)
        fits = [int(d) if d < 1 << 63 else None for d in distance]
        return pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(fits, pa.int64())],
                                          names=["cluster", "distance"])

    def long_or_null(number: int) -> int | None:
        return number if number < 1 << 63 else None

    totals = spark.createDataFrame(
        [(c, long_or_null(n), long_or_null(sum(inertia.values())), [str(x) for x in centroids[c]])
         for c, n in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<string>")
    found = F.arrow_udf(assign, "cluster int, distance long").asNondeterministic()("vector", "apex")
    return (placed.select("row", found.alias("found")).select("row", "found.*")
            .join(F.broadcast(totals), "cluster")
            .select(*(F.col(f"row.`{c}`") for c in kept), *added))
