"""Near duplicates by SimHash fingerprints, compared bit-sliced.

A text's fingerprint has 64 bits that few edits change. Texts whose
fingerprints differ in at most ``radius`` bits are linked, and linked texts
form groups.

Two fingerprints that differ in at most r bits agree in at least 8 - r of their
8 bytes. Each distinct fingerprint is therefore filed once for every choice of
8 - r bytes, and only fingerprints filed together are compared. With a radius
of 2 such a bucket can never hold more than 65,536 fingerprints, whatever the
corpus looks like. Buckets are compared as bit planes: one machine word holds
the same bit of 64 fingerprints, and carry-save counters add up 64 distances at
a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ordermart.operators.components import connected_components
from ordermart.sources.scratch import stored

HASH_SEED = 42
TILE = 1024  # fingerprints compared with each other at a time
SLICE = 65_536  # shingle hashes whose bits are counted at a time


def fingerprint(text: bytes | None, width: int) -> int:
    """SimHash of a UTF-8 text over shingles of ``width`` words, unsigned.

    Words are split at ASCII white space after lower-casing A-Z. A text with
    fewer words counts as one shingle; one without words, or NULL, gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < width:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(width)), strict=False))
    total = max(1, len(words) - width + 1)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", total)
    ones = np.zeros(64, np.int64)
    for at in range(0, total, SLICE):
        bits = np.unpackbits(hashes[at : at + SLICE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit p of all fingerprints as row p, 64 fingerprints to a word."""
    padded = np.zeros(-(-len(prints) // 64) * 64, "<u8")
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def _beyond(counters: list[np.ndarray], overflow: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose bit-sliced count is larger than ``radius``."""
    more, equal = overflow.copy(), ~overflow
    for k in reversed(range(len(counters))):
        if not radius >> k & 1:
            more |= equal & counters[k]
            equal &= ~counters[k]
        else:
            equal &= counters[k]
    return more


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (into ``left`` and ``right``) at most ``radius`` bits apart.

    Every fingerprint on the left meets words of 64 on the right. Words whose
    64 distances all exceed the radius are given up after every eighth plane.
    """
    planes = _planes(right)
    who, word = (x.ravel() for x in np.indices((len(left), planes.shape[1])))
    overflow = np.zeros(len(who), np.uint64)
    counters = [overflow.copy() for _ in range(radius.bit_length())]
    for plane in range(64):
        own = (left >> np.uint64(plane) & np.uint64(1)) * np.uint64(0xFFFFFFFFFFFFFFFF)
        carry = planes[plane][word] ^ own[who]
        for k, count in enumerate(counters):
            counters[k], carry = count ^ carry, count & carry
        overflow |= carry
        if plane % 8 == 7:
            near = ~_beyond(counters, overflow, radius)
            open_words = near != 0
            who, word, overflow, near = who[open_words], word[open_words], overflow[open_words], near[open_words]
            counters = [count[open_words] for count in counters]
    row, lane = np.nonzero(np.unpackbits(near.view(np.uint8), bitorder="little").reshape(-1, 64))
    other = word[row] * 64 + lane
    real = other < len(right)
    return who[row][real], other[real]


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked members one label, the smallest of theirs."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        target = np.arange(len(labels))
        np.minimum.at(target, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (further := target[target]).tobytes() != target.tobytes():
            target = further
        labels = target[labels]


def forest(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints within the radius, at most one each."""
    labels = np.arange(len(prints))
    for i in range(0, len(prints), TILE):
        for j in range(i, len(prints), TILE):
            a, b = close_pairs(prints[i : i + TILE], prints[j : j + TILE], radius)
            labels = _merge(labels, a + i, b + j)
    linked = np.flatnonzero(labels != np.arange(len(prints)))
    return prints[linked], prints[labels[linked]]


def _byte_masks(radius: int) -> np.ndarray:
    """A mask for every choice of the bytes that must agree."""
    return np.array(
        [sum(0xFF << 8 * k for k in kept) for kept in combinations(range(8), 8 - radius)], np.uint64
    )


def _link_buckets(radius: int):
    masks = _byte_masks(radius)

    def link(prints: np.ndarray, starts: np.ndarray) -> Iterator[pd.DataFrame]:
        """Compare whole buckets, small ones several at a time: a link is a link wherever it is found."""
        sizes = np.diff(np.append(starts, len(prints)))
        shared = np.repeat(sizes > 1, sizes)
        prints, sizes = prints[shared], sizes[sizes > 1]
        ends, at = np.cumsum(sizes), 0
        while at < len(prints):
            until = ends[max(np.searchsorted(ends, at + TILE, "right") - 1, np.searchsorted(ends, at, "right"))]
            a, b = forest(np.unique(prints[at:until]), radius)
            if len(a):
                yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})
            at = until

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mask, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            mask = np.append(mask, batch["mask"].to_numpy(np.int64))
            prints = np.append(prints, batch["print"].to_numpy(np.int64).view(np.uint64))
            key = prints & masks[mask]
            starts = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (mask[1:] != mask[:-1])))
            last = starts[-1]  # its bucket may go on in the next batch
            yield from link(prints[:last], starts[:-1])
            mask, prints = mask[last:], prints[last:]
        if len(prints):
            yield from link(prints, np.array([0]))

    return run


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all of the distinct fingerprints within ``radius`` bits.

    ``prints`` has one column ``print`` (signed 64-bit). Not every pair is
    listed, but every two fingerprints within the radius are connected.
    """
    if not 0 <= radius <= 3:
        raise ValueError("radius must be from 0 to 3 bits")
    masks = [int(m) for m in _byte_masks(radius).view(np.int64)]
    filed = prints.select(
        F.posexplode(F.array(*(F.lit(m).cast("long") for m in masks))).alias("mask", "kept"), "print"
    )
    key = F.col("print").bitwiseAND(F.col("kept"))
    return (
        filed.withColumn("key", key)
        .drop("kept")
        .repartition("mask", "key")
        .sortWithinPartitions("mask", "key")
        .select("mask", "print")
        .mapInPandas(_link_buckets(radius), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, width: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fingerprint every text and group near duplicates.

    Returns one row per row of ``docs``: the id, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id that can be reached over
    links, the row's own included. NULL texts count as empty, and all texts
    without words share fingerprint zero. Rows without an id link others but
    give no component its name; a group of only such rows has a NULL component.
    """
    mark = F.pandas_udf(
        lambda texts: pd.Series(
            np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64), dtype="int64"
        ),
        "long",
    )
    marked = stored(
        docs.select(F.col(id_col).alias("id"), mark(F.col(text_col).cast("binary")).alias("print")), "simhash"
    )
    distinct = marked.groupBy("print").agg(F.min("id").alias("first_id"))
    groups = connected_components(link_fingerprints(distinct.select("print"), radius))
    member = distinct.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    names = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = member.join(names, "component").select("print", "component_id")
    return marked.join(named, "print").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def keep_first_of_group(
    docs: DataFrame, width: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the smallest id stays.

    Of repeated rows with one id, one stays. Rows without an id cannot be named
    as copies and all stay.
    """
    copies = (
        near_duplicates(docs, width, radius, id_col, text_col)
        .where(F.col(id_col) != F.col("component_id"))
        .select(id_col)
        .distinct()
    )
    kept = docs.join(copies, id_col, "left_anti").select(*docs.columns)
    ids = docs.select(id_col).where(F.col(id_col).isNotNull())
    repeated = ids.groupBy(id_col).count().where("count > 1").select(id_col)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, id_col, "left_semi").select(*docs.columns).dropDuplicates([id_col])
    return kept.join(repeated, id_col, "left_anti").select(*docs.columns).unionByName(once)
