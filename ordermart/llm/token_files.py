"""Token ids in compact binary files.

Ids are written with a canonical Huffman code whose lengths come from the
counts of the whole corpus and are limited, so that a decoder needs one table
lookup for each id. Documents follow each other in order of id. They are stored
in frames of about a million tokens. Each block of up to ``BLOCK`` tokens of a document
has a checkpoint, the position of its first bit in the frame, and all blocks of
a frame are decoded side by side.

A folder of token files holds two Parquet tables: ``codes`` with the code length
of every id that occurs, and ``frames``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ordermart.llm.bpe_stream import tokenizer_for

MAX_LENGTH = 20  # bits of a code
BLOCK = 512  # tokens between checkpoints
FRAME = 1 << 20  # tokens of a frame, unless one document has more
SLICE = 1 << 17  # tokens counted or coded in one go, unless one document has more
FEED = 1 << 14  # characters tokenized in one go


def code_lengths(weights: np.ndarray, limit: int = MAX_LENGTH) -> np.ndarray:
    """Best code lengths of at most ``limit`` bits for symbols with these weights.

    Package-merge: pairs of the cheapest items are packed ``limit`` times; how often
    a symbol is in the packs finally taken is its length.
    """
    count = len(weights)
    if count < 2:
        return np.ones(count, np.int64)
    if count > 1 << limit:
        raise ValueError(f"{count} symbols do not fit into codes of {limit} bits")
    order = np.argsort(weights, kind="stable")
    single, packs, rounds = weights[order].astype(np.int64), np.empty(0, np.int64), []
    for _ in range(limit):
        items = np.concatenate([single, packs])
        by_weight = np.argsort(items, kind="stable")
        rounds.append(by_weight < count)
        items = items[by_weight]
        packs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, taken = np.zeros(count, np.int64), 2 * count - 2
    for is_single in reversed(rounds):
        symbols = int(is_single[:taken].sum())
        lengths[order[:symbols]] += 1
        taken = 2 * (taken - symbols)
    return lengths


class CanonicalCode:
    """Codes in order of length and id, so that the lengths alone define them."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((symbols, lengths))
        symbols, lengths = symbols[order], lengths[order]
        self.bits = int(lengths.max(initial=1))
        spans = np.int64(1) << (self.bits - lengths)  # table entries of each code
        starts = np.cumsum(spans) - spans
        top = int(symbols.max(initial=0)) + 1
        self._code, self._length = np.zeros(top, np.uint64), np.zeros(top, np.int64)
        self._code[symbols] = (starts >> (self.bits - lengths)).astype(np.uint64)
        self._length[symbols] = lengths
        self._symbol_at, self._length_at = np.repeat(symbols, spans), np.repeat(lengths, spans)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Bits of documents of ``sizes`` ids each, and the byte after each document.

        Every document begins with a new byte.
        """
        code, length = self._code[ids], self._length[ids]
        ends, last = np.cumsum(length), np.cumsum(sizes)
        until = np.append(0, ends)[last]
        size = -(-np.diff(until, prepend=0) // 8)
        stops = np.cumsum(size)
        begins = ends - length + np.repeat((stops - size) * 8 - np.append(0, until[:-1]), sizes)
        word, room = begins >> 6, 64 - (begins & 63) - length  # bits left in the word; negative: runs over
        left, right = np.maximum(room, 0).astype(np.uint64), np.maximum(-room, 0).astype(np.uint64)
        words = np.zeros((int(stops[-1]) >> 3) + 2, np.uint64)
        firsts = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[firsts]] = np.bitwise_or.reduceat(code << left >> right, firsts)
        over = room < 0
        words[word[over] + 1] |= code[over] << (64 - right[over])
        return words.astype(">u8").tobytes()[: int(stops[-1])], stops

    def checkpoints(self, ids: np.ndarray) -> np.ndarray:
        """The bit at which each block of ``BLOCK`` ids of a document begins."""
        return np.append(0, np.cumsum(self._length[ids]))[:-1:BLOCK]

    def decode(self, data: bytes, checkpoints: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Ids of all blocks in turn; one step decodes the next id of every block that has one."""
        stream = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint32)
        ahead = stream[:-3] << 24 | stream[1:-2] << 16 | stream[2:-1] << 8 | stream[3:]  # 32 bits from each byte on
        order = np.argsort(-counts, kind="stable")  # blocks that end early come last
        at, open_blocks = checkpoints[order], np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), "left")
        ids = np.zeros((len(counts), BLOCK), np.uint32)
        for step, count in enumerate(open_blocks):
            at = at[:count]
            entry = (ahead[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.bits)
            ids[order[:count], step] = self._symbol_at[entry]
            at = at + self._length_at[entry]
        return ids[np.arange(BLOCK) < counts[:, None]]


FRAMES = "part int, before long, doc_ids array<long>, lengths array<long>, checkpoints array<long>, bits binary"
CODED = "id long, length long, checkpoints array<long>, bits binary"


def encode_texts(
    docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, tokens)`` of every text; NULL counts as empty.

    ``tokens`` are little-endian unsigned 32-bit integers that end with ``end_id``.
    """
    end = np.uint32(end_id).tobytes()

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        tokenizer = tokenizer_for(tokenizer_file, special=False, feed=FEED)
        return pa.array([tokenizer.encode(t.as_py() or "").tobytes() + end for t in texts], pa.binary())

    return docs.select(F.col(id_col).alias("id"), encode(F.col(text_col)).alias("tokens"))


def _slices(column: pa.Array) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """Ids of each document, a slice of documents at a time, with where the slice begins and ends."""
    ends = np.cumsum([len(t.as_buffer()) // 4 for t in column])
    cuts = np.append(np.flatnonzero(np.diff(ends // SLICE, prepend=-1)), len(ends))
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield a, b, [np.frombuffer(t.as_buffer(), "<u4") for t in column[a:b]]


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(0, np.int64)
    for batch in batches:
        for _, _, texts in _slices(batch.column(0)):
            counts = np.bincount(np.concatenate(texts))
            if len(counts) > len(totals):
                counts, totals = totals, counts.astype(np.int64)
            totals[: len(counts)] += counts
    found = np.flatnonzero(totals)
    yield pa.record_batch([pa.array(found), pa.array(totals[found])], ["token", "n"])


def write_token_files(tokens: DataFrame, folder: str) -> None:
    """Write ``(id, tokens)`` as token files, in order of id (NULL first), equal ids in order of their bits.

    ``tokens`` is read twice, so it should be a stored table. The driver receives one
    count for each different token id.
    """
    spark = tokens.sparkSession
    counted = tokens.select("tokens").mapInArrow(_count_ids, "token long, n long")
    counts = counted.groupBy("token").agg(F.sum("n").alias("n")).orderBy("token").toPandas()
    symbols = counts["token"].to_numpy(np.int64)
    lengths = code_lengths(counts["n"].to_numpy(np.int64))
    rows = list(zip(symbols.tolist(), lengths.tolist(), strict=True))
    spark.createDataFrame(rows, "token long, length long").coalesce(1).write.parquet(f"{folder}/codes")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = CanonicalCode(symbols, lengths)
        for batch in batches:
            for a, b, texts in _slices(batch.column(1)):
                sizes = np.array([len(t) for t in texts])
                bits, stops = code.encode(np.concatenate(texts), sizes)
                parts = [bits[a:b] for a, b in zip(np.append(0, stops[:-1]), stops, strict=True)]
                marks = pa.array([code.checkpoints(t) for t in texts], pa.list_(pa.int64()))
                columns = [batch.column(0)[a:b], pa.array(sizes), marks, pa.array(parts, pa.binary())]
                yield pa.record_batch(columns, ["id", "length", "checkpoints", "bits"])

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, held, at = TaskContext.get().partitionId(), 0, 0, 0
        ids, sizes, marks, parts = [], [], [], []

        def frame() -> pa.RecordBatch:
            columns = [[part], [before], [ids], [sizes], [marks], [b"".join(parts)]]
            kinds = [pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary()]
            names = ["part", "before", "doc_ids", "lengths", "checkpoints", "bits"]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            for doc_id, size, own, bits in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and held + size > FRAME:
                    yield frame()
                    before, held, at = before + held, 0, 0
                    ids, sizes, marks, parts = [], [], [], []
                ids.append(doc_id)
                sizes.append(size)
                marks += [at + m for m in own]
                parts.append(bits)
                held, at = held + size, at + 8 * len(bits)
        if ids:
            yield frame()

    # Ranges of ids come from the ids alone, so that nothing is encoded for them.
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    bounds = tokens.where("id IS NOT NULL").approxQuantile("id", [k / parts for k in range(1, parts)], 0.1 / parts)
    bounds = np.unique(np.array(bounds, np.int64))

    @F.arrow_udf("int")
    def range_of(ids: pa.Array) -> pa.Array:
        known = ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        return pa.array(np.searchsorted(bounds, known, "right").astype(np.int32))

    coded = tokens.select("id", "tokens").mapInArrow(encode, CODED)
    ordered = coded.repartitionById(len(bounds) + 1, range_of("id")).sortWithinPartitions("id", "bits")
    ordered.mapInArrow(frames, FRAMES).write.parquet(f"{folder}/frames")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, start, tokens)`` of every document in ``folder``.

    ``start`` is the number of tokens in all documents before it; ``tokens`` are as in ``encode_texts``.
    """
    codes = spark.read.parquet(f"{folder}/codes").toPandas()  # at most one row for each id of the vocabulary
    symbols, lengths = codes["token"].to_numpy(), codes["length"].to_numpy()
    frames = spark.read.schema(FRAMES).parquet(f"{folder}/frames")
    sizes = frames.groupBy("part").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, b) -> a + b)")).alias("size"))
    first = F.coalesce(F.sum("size").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.select("part", first.alias("part_start"))  # one row for each written partition

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = CanonicalCode(symbols, lengths)
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["lengths"], np.int64)
                blocks = -(-sizes // BLOCK)
                counts = np.full(blocks.sum(), BLOCK)
                counts[np.cumsum(blocks)[sizes > 0] - 1] = (sizes - (blocks - 1) * BLOCK)[sizes > 0]
                ids = code.decode(row["bits"], np.array(row["checkpoints"], np.int64), counts).tobytes()
                ends = list(accumulate(row["lengths"], initial=0))
                texts = [ids[4 * a : 4 * b] for a, b in zip(ends, ends[1:], strict=False)]
                starts = [row["start"] + a for a in ends[:-1]]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()), pa.array(texts, pa.binary())]
                yield pa.record_batch(columns, ["id", "start", "tokens"])

    placed = frames.join(parts, "part").select(
        (F.col("part_start") + F.col("before")).alias("start"), "doc_ids", "lengths", "checkpoints", "bits"
    )
    return placed.mapInArrow(decode, "id long, start long, tokens binary")
