"""Approximate nearest neighbours by an inverted multi-index.

Each half of a vector is quantised on its own, so a few centroids per half span
many cells. For a query, a heap walks over pairs of centroids in order of their
summed inner products with the query's halves, until the cells seen hold enough
vectors. All vectors of those cells are then compared exactly.

Vectors are stored in blocks of bounded size, in order of cell, and a query is
compared exactly with every block that holds one of its cells. Equal vectors are
indexed once, with the smallest ids that have them: no answer can need more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ordermart.sources.scratch import stored

SAMPLE = 20_000  # vectors that centroids are learned from
CELL = 16  # vectors of an average cell
MOST_CENTROIDS = 1024  # of a half
BLOCK = 4096  # vectors stored together; no block has more than twice as many, hash luck aside
SEED = 11


def k_means(points: np.ndarray, count: int, rounds: int = 15) -> np.ndarray:
    """Centroids of ``points``; fewer than ``count`` if there are fewer different points."""
    points = points.astype(np.float64)
    different = np.unique(points, axis=0)
    centres = np.random.default_rng(SEED).permutation(different)[:count]
    for _ in range(rounds):
        nearest = np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of both halves, and how many vectors each pair of them has."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray  # (first, second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector: its nearest centroid for either half."""
        split = vectors.shape[1] // 2
        places = []
        for half, centres in ((vectors[:, :split], self.first), (vectors[:, split:], self.second)):
            places.append(np.argmin((centres**2).sum(1) - 2 * half @ centres.T, axis=1))
        return places[0] * len(self.second) + places[1]

    def walk(self, query: np.ndarray, candidates: int) -> list[int]:
        """Filled cells in order of summed inner product, until they hold ``candidates`` vectors."""
        split = len(query) // 2
        a, b = self.first @ query[:split], self.second @ query[split:]
        rows, columns = np.argsort(-a), np.argsort(-b)
        heap, seen, found, cells = [(-a[rows[0]] - b[columns[0]], 0, 0)], {(0, 0)}, 0, []
        while heap and found < candidates:
            _, i, j = heappop(heap)
            if size := self.sizes[rows[i], columns[j]]:
                cells.append(int(rows[i] * len(self.second) + columns[j]))
                found += size
            for x, y in ((i + 1, j), (i, j + 1)):
                if x < len(rows) and y < len(columns) and (x, y) not in seen:
                    seen.add((x, y))
                    heappush(heap, (-a[rows[x]] - b[columns[y]], x, y))
        return cells


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _fit(vectors: DataFrame, total: int) -> MultiIndex:
    sample = vectors.orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE).select("vector").toPandas()
    points = np.stack(sample["vector"].to_numpy())
    split, count = points.shape[1] // 2, int(np.clip(np.sqrt(total / CELL), 1, MOST_CENTROIDS))
    first, second = k_means(points[:, :split], count), k_means(points[:, split:], count)
    return MultiIndex(first, second, np.zeros((len(first), len(second)), np.int64))


def _best(scores: np.ndarray, ids: list[list[int]], own: int, k: int) -> list[tuple[float, int]]:
    """The ``k`` best ``(-score, id)`` other than the query's own row."""
    wanted = min(k + 1, len(scores))
    least = np.partition(scores, len(scores) - wanted)[len(scores) - wanted]
    found = [(-scores[n], i) for n in np.flatnonzero(scores >= least) for i in ids[n] if i != own]
    return sorted(found)[:k]


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 20, share: float = 0.4, size: int | None = None,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row where ``queries`` holds.

    Returns ``query_id, rank`` (from 1)``, id_col, score``, ties in order of id; a query
    is no neighbour of itself. ``share`` is the part of all different vectors
    that a query's cells hold at least. Vectors without any clusters need about 0.4 for nine true
    neighbours of ten; clustered ones need far less. ``size`` is the
    vectors' length, by default that of most rows. Vectors that are NULL, of another
    length, zero, or with NULL or infinite components take no part, nor do rows without an id.
    """
    schema = f"query_id long, rank int, {id_col} long, score double"
    spark = vectors.sparkSession
    if size is None:
        lengths = vectors.where(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("size")).count()
        most = lengths.orderBy(F.desc("count"), "size").first()
        size = most["size"] if most else 0
    rows = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col), size)).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asks"),
    )
    smallest = W.partitionBy("vector").orderBy("id")
    different = stored(
        rows.select("id", "vector").withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")),
        "vectors",
    )
    total = different.count()
    if not total:
        return spark.createDataFrame([], schema)
    index = _fit(different, total)

    @F.arrow_udf("long")
    def cell_of(column: pa.Array) -> pa.Array:
        return pa.array(index.cells(_matrix(column)))

    filed = stored(different.select(cell_of("vector").alias("cell"), "vector", "ids"), "cells")
    sizes = np.zeros(index.sizes.size, np.int64)
    for cell, count in filed.groupBy("cell").count().collect():  # at most one row for each cell
        sizes[cell] = count
    index = MultiIndex(index.first, index.second, sizes.reshape(index.sizes.shape))
    ends = np.cumsum(sizes)
    first_block, last_block = (ends - sizes) // BLOCK, np.maximum(ends - 1, 0) // BLOCK

    @F.arrow_udf("array<long>")
    def blocks_for(column: pa.Array) -> pa.Array:
        walks = (index.walk(query, int(np.ceil(share * total))) for query in _matrix(column))
        wanted = [{b for c in w for b in range(first_block[c], last_block[c] + 1)} for w in walks]
        return pa.array([sorted(w) for w in wanted], pa.list_(pa.int64()))

    @F.arrow_udf("long")
    def block_of(cells: pa.Array, spread: pa.Array) -> pa.Array:
        cell = cells.to_numpy()
        return pa.array(first_block[cell] + spread.to_numpy() % (last_block[cell] - first_block[cell] + 1))

    entries = filed.select(block_of("cell", F.xxhash64("vector")).alias("block"), F.lit(False).alias("asks"), "vector", "ids")
    asked = rows.where("asks").select(
        F.explode(blocks_for("vector")).alias("block"), F.lit(True).alias("asks"), "vector", F.array("id").alias("ids")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by block, first the indexed vectors, then the queries."""
        at, block, ids = None, [], []
        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([batch.column(n).to_numpy(zero_copy_only=False) for n in range(2)], axis=1).astype(np.int64)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            numbers, points = batch.column(3).to_pylist(), _matrix(batch.column(2))
            out = []
            for a, b in zip(cuts, cuts[1:], strict=False):
                if keys[a][0] != at:
                    at, block, ids = keys[a][0], [], []
                if not keys[a][1]:
                    block, ids = [*block, points[a:b]], ids + numbers[a:b]
                elif ids:
                    block = [np.concatenate(block)]
                    for scores, (own,) in zip(points[a:b] @ block[0].T, numbers[a:b], strict=True):
                        out.append((own, [{"loss": s, "id": i} for s, i in _best(scores, ids, own, k)]))
            kind = pa.list_(pa.struct([("loss", pa.float64()), ("id", pa.int64())]))
            yield pa.record_batch([pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], kind)], ["query_id", "best"])

    compared = (
        entries.unionByName(asked).repartition("block").sortWithinPartitions("block", "asks")
        .mapInArrow(compare, "query_id long, best array<struct<loss: double, id: long>>")
    )
    # One short list for each block that a query visited.
    best = compared.groupBy("query_id").agg(F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "found")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("found.id").alias(id_col), (-F.col("found.loss")).alias("score")
    )
