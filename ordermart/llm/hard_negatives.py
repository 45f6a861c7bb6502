"""Hard negatives for contrastive training, found exactly with cover trees.

A hard negative of an anchor and one of its positives has another label and scores
nearly as high as the positive. Scores are inner products. One more coordinate gives all
candidates the same norm, so they lie on a sphere, and the angles that a node of the tree covers bound
the inner product of everything below it from both sides.

The top of the tree is learned from a bounded sample, and each of its cells knows the angle that
all its rows cover. Cells are stored in blocks of limited size; a task builds the tree of
one block and descends it for every anchor that the bounds send there, best node first. Nodes outside the
wanted window of scores are skipped, and the rows of the leaves that are left are scored exactly. The
sample also gives each anchor a score that its answers must reach, before any block is read.

Rows without an id or a label take no part, nor do vectors that are NULL, of another
length than most, or with NULL or infinite components. Ties go to the smaller id.
Whole numbers are scored exactly while inner products stay below 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.vectors import is_complete, matrix, usual_length
from ordermart.sources.scratch import stored

SAMPLE_BYTES = 1 << 23  # of the rows that the top of the tree is learned from, sent to every task
BLOCK_BYTES = 1 << 24  # of the vectors of a block
LEAST_BLOCK = 1024  # rows
CELLS = 1024  # at most, at the top of the tree
LEAF = 64  # rows
CHILDREN = 64  # of a node; rows that need more to halve their angle stay together
SLACK = 1e-6  # radians that bounds give away to rounding

FOUND = "array<struct<loss: double, id: long>>"
WINDOWS = "array<struct<low: double, high: double, id: long, score: double>>"


def on_sphere(points: np.ndarray, norm: float) -> np.ndarray:
    """Unit vectors with one coordinate more, which makes up for norms below ``norm``."""
    rest = np.sqrt(np.maximum(norm**2 - (points**2).sum(1), 0))
    return np.column_stack([points, rest]) / (norm or 1.0)


def angles(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(points @ centre, -1, 1))


def cover(points: np.ndarray, reach: float, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows that serve as centres, the number of the nearest one for each row, and its angle.

    The row furthest from all centres becomes the next one, until all are within
    ``reach`` or there are ``most`` centres.
    """
    centres, nearest, away = [0], np.zeros(len(points), np.int64), angles(points, points[0])
    while away.max() > reach and len(centres) < most:
        centres.append(int(away.argmax()))
        closer = angles(points, points[centres[-1]])
        nearest[closer < away] = len(centres) - 1
        away = np.minimum(away, closer)
    return np.array(centres), nearest, away


@dataclass(frozen=True)
class Bounds:
    """The inner products that nodes can hold: centres on the sphere and covered angles."""

    centres: np.ndarray
    radii: np.ndarray
    norm: float

    def of(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Smallest and largest possible inner product with ``query`` below each node."""
        scale = float(np.linalg.norm(query)) * self.norm
        unit = np.append(query, 0.0) / (np.linalg.norm(query) or 1.0)
        away, radii = angles(self.centres, unit), self.radii + SLACK
        return scale * np.cos(np.minimum(away + radii, np.pi)), scale * np.cos(np.maximum(away - radii, 0))


def best(scores: np.ndarray, ids: np.ndarray, low: float, high: float, k: int) -> list[tuple[float, int]]:
    """The ``k`` largest scores from ``low`` to ``high`` as ``(-score, id)``; ``ids`` rise."""
    fit = np.flatnonzero((scores >= low) & (scores <= high))
    if len(fit) > k:
        least = np.partition(scores[fit], len(fit) - k)[len(fit) - k]
        fit = np.concatenate([fit[scores[fit] > least], fit[scores[fit] == least][:k]])
    return sorted(zip((-scores[fit]).tolist(), ids[fit].tolist(), strict=True))[:k]


class CoverTree:
    """Nested covers of some rows: every level halves the angle that its nodes cover."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, labels: np.ndarray, norm: float):
        order = np.argsort(ids, kind="stable")
        self._points, self._ids, self._labels = points[order], ids[order], labels[order]
        sphere = on_sphere(self._points, norm)
        self._below: list[np.ndarray] = []  # numbers of child nodes, or else rows
        self._leaf: list[bool] = []
        centres, radii = [sphere[0]], [np.pi]
        waiting = [np.arange(len(sphere))]
        while len(self._below) < len(waiting):
            rows = waiting[len(self._below)]
            reach = radii[len(self._below)] / 2
            split = len(rows) > LEAF and reach > SLACK
            if split:
                chosen, nearest, away = cover(sphere[rows], reach, CHILDREN)
                split = away.max() <= reach
            self._leaf.append(not split)
            if not split:
                self._below.append(rows)
                continue
            self._below.append(np.arange(len(waiting), len(waiting) + len(chosen)))
            for k, centre in enumerate(chosen):
                waiting.append(rows[nearest == k])
                centres.append(sphere[rows[centre]])
                radii.append(float(away[nearest == k].max()))
        self._bounds = Bounds(np.array(centres), np.array(radii), norm)

    def search(
        self, query: np.ndarray, own: int, label: int, same: bool, windows: list[tuple[float, float]], k: int
    ) -> list[list[tuple[float, int]]]:
        """For each window of scores, the ``k`` best ``(-score, id)`` with the same or another label."""
        found: list[list[tuple[float, int]]] = [[] for _ in windows]
        lows = [low for low, _ in windows]
        least, most = self._bounds.of(query)
        heap = [(-np.inf, 0)]
        while heap:
            _, node = heappop(heap)
            if not any(most[node] >= low and least[node] <= high for low, (_, high) in zip(lows, windows, strict=True)):
                continue
            below = self._below[node]
            if not self._leaf[node]:
                for child in below.tolist():
                    heappush(heap, (-most[child], child))
                continue
            below = below[((self._labels[below] == label) == same) & (self._ids[below] != own)]
            scores = self._points[below] @ query
            for w, (_, high) in enumerate(windows):
                found[w] = sorted(found[w] + best(scores, self._ids[below], lows[w], high, k))[:k]
                if len(found[w]) == k:
                    lows[w] = max(lows[w], -found[w][-1][0])
        return found


@dataclass(frozen=True)
class Index:
    """Rows filed by block, the bounds of each block, and the sample that tasks start from."""

    filed: DataFrame  # block, id, label, vector
    bounds: Bounds
    cell_of_block: np.ndarray
    sample: tuple[np.ndarray, np.ndarray, np.ndarray]  # vectors, ids, labels; ids rise
    length: int

    def search(self, asked: DataFrame, same: bool, k: int) -> DataFrame:
        """``(anchor, positive, positive_score, found)`` for each window of the anchors in ``asked``.

        ``asked`` has ``id, label, vector, windows``.
        """
        bounds, cells, length, (points, ids, labels) = self.bounds, self.cell_of_block, self.length, self.sample

        @F.arrow_udf(f"struct<windows: {WINDOWS}, blocks: array<int>>")
        def route(own: pa.Array, label: pa.Array, vectors: pa.Array, windows: pa.Array) -> pa.Array:
            """Blocks that may hold an answer, and windows narrowed by answers in the sample."""
            routes = []
            for number, kind, query, wanted in zip(own.to_pylist(), label.to_pylist(), matrix(vectors, length), windows.to_pylist(), strict=True):
                fit = ((labels == kind) == same) & (ids != number)
                scores = points[fit] @ query
                least, most = bounds.of(query)
                needed = np.zeros(len(most), bool)
                for window in wanted:
                    known = best(scores, ids[fit], window["low"], window["high"], k)
                    if len(known) == k:
                        window["low"] = max(window["low"], -known[-1][0])
                    needed |= (most >= window["low"]) & (least <= window["high"])
                routes.append({"windows": wanted, "blocks": np.flatnonzero(needed[cells]).tolist()})
            window = pa.struct([("low", pa.float64()), ("high", pa.float64()), ("id", pa.int64()), ("score", pa.float64())])
            return pa.array(routes, pa.struct([("windows", pa.list_(window)), ("blocks", pa.list_(pa.int32()))]))

        def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Rows come by block, first those filed there, then the anchors."""
            at, parts, tree = None, [], None
            for batch in batches:
                if not len(batch):
                    continue
                block, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
                numbers, kinds, vectors = batch.column(2).to_numpy(), batch.column(3).to_numpy(), matrix(batch.column(4), length)
                cuts = [0, *(np.flatnonzero((block[1:] != block[:-1]) | (asks[1:] != asks[:-1])) + 1), len(block)]
                out = []
                for a, b in zip(cuts, cuts[1:], strict=False):
                    if block[a] != at:
                        at, parts, tree = block[a], [], None
                    if not asks[a]:
                        parts.append((vectors[a:b], numbers[a:b], kinds[a:b]))
                        continue
                    tree = tree or CoverTree(*map(np.concatenate, zip(*parts, strict=True)), bounds.norm)
                    for n in range(a, b):
                        windows = batch.column(5)[n].as_py()
                        limits = [(w["low"], w["high"]) for w in windows]
                        for w, hits in zip(windows, tree.search(vectors[n], numbers[n], kinds[n], same, limits, k), strict=True):
                            if hits:
                                out.append((numbers[n], w["id"], w["score"], [{"loss": s, "id": i} for s, i in hits]))
                kinds_out = [pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.struct([("loss", pa.float64()), ("id", pa.int64())]))]
                columns = [pa.array([row[c] for row in out], kind) for c, kind in enumerate(kinds_out)]
                yield pa.record_batch(columns, ["anchor", "positive", "positive_score", "found"])

        filed = self.filed.select("block", F.lit(False).alias("asks"), "id", "label", "vector", F.lit(None).cast(WINDOWS).alias("windows"))
        routed = asked.select("id", "label", "vector", route("id", "label", "vector", "windows").alias("to"))
        sent = routed.select(F.explode("to.blocks").alias("block"), F.lit(True).alias("asks"), "id", "label", "vector", "to.windows")
        hits = (
            filed.unionByName(sent).repartition(max(1, len(cells)), "block").sortWithinPartitions("block", "asks")
            .mapInArrow(descend, f"anchor long, positive long, positive_score double, found {FOUND}")
        )
        # One short list for each block that an anchor was sent to.
        return hits.groupBy("anchor", "positive", "positive_score").agg(
            F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, k).alias("found")
        )


def build_index(rows: DataFrame, length: int) -> Index | None:
    """File ``id, label, vector`` by the cells of the tree's top; None without rows."""
    norms = F.aggregate("vector", F.lit(0.0), lambda total, c: total + c * c)
    total, norm = rows.agg(F.count("*"), F.sqrt(F.max(norms))).first()
    if not total:
        return None
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(max(1, SAMPLE_BYTES // (8 * length))).toPandas().sort_values("id")
    sample = np.stack(chosen["vector"].to_numpy()), chosen["id"].to_numpy(), chosen["label"].to_numpy()
    size = int(np.clip(total // CHILDREN, LEAST_BLOCK, max(LEAST_BLOCK, BLOCK_BYTES // (8 * length))))
    sphere = on_sphere(sample[0], norm)
    centres = sphere[cover(sphere, 0.0, int(np.clip(total // size, 1, CELLS)))[0]]

    @F.arrow_udf("struct<cell: int, away: double>")
    def file(vectors: pa.Array) -> pa.Array:
        cosines = np.clip(on_sphere(matrix(vectors, length), norm) @ centres.T, -1, 1)
        cells = cosines.argmax(1)
        columns = [pa.array(cells, pa.int32()), pa.array(np.arccos(cosines[np.arange(len(cells)), cells]))]
        return pa.StructArray.from_arrays(columns, ["cell", "away"])

    placed = stored(rows.select("id", "label", "vector", file("vector").alias("at")), "placed-vectors")
    counts, radii = np.zeros(len(centres), np.int64), np.zeros(len(centres))
    for cell, count, away in placed.groupBy("at.cell").agg(F.count("*"), F.max("at.away")).collect():  # one row for each cell
        counts[cell], radii[cell] = count, away
    blocks = -(-counts // size)
    first = (np.cumsum(blocks) - blocks).tolist()
    start, parts = (F.get(F.lit(x).cast("array<int>"), F.col("at.cell")) for x in (first, blocks.tolist()))
    filed = placed.select((start + F.pmod(F.xxhash64("id"), parts)).cast("int").alias("block"), "id", "label", "vector")
    return Index(filed, Bounds(centres, radii, norm), np.repeat(np.arange(len(centres)), blocks), sample, length)


def mine_hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """Hard negatives for every row where ``anchors`` holds.

    An anchor's positives are the ``positives`` best other rows of its label. For each, the
    ``negatives`` best rows of other labels are returned whose score is ``low`` to ``high`` percent of
    the positive's: ``anchor_id, positive_id, rank`` (from 1)``, negative_id, positive_score,
    negative_score``. Labels are whole numbers. Ids must be unique. Copies of one vector may be any part
    of the rows; they are spread over several blocks.
    """
    spark = rows.sparkSession
    length = usual_length(rows, vector_col)
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & is_complete(F.col(vector_col), length)
    clean = rows.where(usable).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks"),
    )
    index = build_index(clean.drop("asks"), length)
    if index is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double")
    asked = clean.where("asks").drop("asks")
    anything = F.expr(f"CAST(array(named_struct('low', double('-Infinity'), 'high', double('Infinity'), 'id', NULL, 'score', NULL)) AS {WINDOWS})")
    nearest = index.search(asked.withColumn("windows", anything), same=True, k=positives)
    windows = F.transform("found", lambda p: F.struct(
        (-p["loss"] * low / 100).alias("low"), (-p["loss"] * high / 100).alias("high"), p["id"].alias("id"), (-p["loss"]).alias("score"),
    ))
    wanted = stored(nearest.select(F.col("anchor").alias("id"), windows.alias("windows")), "positives")
    found = index.search(asked.join(wanted, "id"), same=False, k=negatives)
    return found.select("anchor", "positive", "positive_score", F.posexplode("found").alias("place", "hit")).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), (F.col("place") + 1).alias("rank"),
        F.col("hit.id").alias("negative_id"), "positive_score", (-F.col("hit.loss")).alias("negative_score"),
    )
