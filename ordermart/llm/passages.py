"""Remove passages that an earlier document already has, by prefix-free parsing.

A rolling hash picks trigger places in every text, and these cut it into
phrases. The trigger of a string of ``length`` bytes is its ``GRAM`` bytes with the
smallest hash, so equal strings have equal triggers wherever they stand, and
each string lies within one phrase. Phrases therefore overlap by ``length - 1``
bytes, and repeated text consists of repeated phrases:

1. Triggers that only one document has are put aside. Strings that two
   documents share cannot have them.
2. The other phrases form the dictionary, each once per chunk of documents. Its
   suffixes, cut at ``length`` bytes, are sorted by fingerprint, which brings equal
   strings together and gives the first document of each. A passage that many documents
   share stands in as many different phrases, all with the same triggers. Phrases of such
   frequent triggers are taken apart: their strings are dealt out by fingerprint, each once per chunk.
3. The parse, which phrase stands where, carries the answers back to all texts.

Documents are kept in compressed chunks. Only hashes, dictionary phrases and
answers are exchanged between chunks, spread evenly by trigger or fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.sources.scratch import stored

GRAM = 20  # bytes of a trigger
CHUNK = 2_000_000  # bytes of text in a chunk, unless one document has more
BUCKET = 4_000_000  # bytes of text for each bucket of triggers
FREQUENT = 16  # a trigger is frequent if its phrases would fill this part of a bucket
_LAST = np.iinfo(np.int64).max  # stands for a missing id
_APART = 1 << 32  # stands for the bucket of phrases with frequent triggers; beyond all others
_LETTERS = np.random.default_rng(5).integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_LOW = np.uint64(0xFFFFFFFF)


@lru_cache(1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2**64."""
    steps = np.repeat(np.array([[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64), count, axis=1)
    steps[:, 0] = 1
    up, down = np.multiply.accumulate(steps, axis=1)
    return up, down


class RollingHash:
    """Hashes of any substring of a text, from prefix sums."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(10, len(data).bit_length())
        self._up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTERS[data] * self._up[: len(data)], out=self._sums[1:])

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return self._mixed((self._sums[starts + lengths] - self._sums[starts]) * self._down[starts])

    def everywhere(self, length: int) -> np.ndarray:
        count = len(self._sums) - length
        return self._mixed((self._sums[length:] - self._sums[:count]) * self._down[:count])

    @staticmethod
    def _mixed(values: np.ndarray) -> np.ndarray:
        values ^= values >> np.uint64(31)
        values *= np.uint64(0xBF58476D1CE4E5B9)
        values ^= values >> np.uint64(29)
        return values


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` for all i, ``counts[i]`` numbers each."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and exclusive ends of the runs of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]


@dataclass
class Parse:
    """The phrases of a chunk: where they start, how many strings they hold, and their triggers."""

    data: np.ndarray
    ids: np.ndarray
    ends: np.ndarray  # of documents
    starts: np.ndarray
    counts: np.ndarray
    trigger: np.ndarray  # index into slots
    slots: np.ndarray  # bucket and remainder of each different trigger, in order
    rolling: RollingHash | None

    @property
    def owner(self) -> np.ndarray:
        """The document of each phrase."""
        return np.searchsorted(self.ends, self.starts, "right")


def _buckets(sorted_buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each bucket with its slice."""
    cuts = np.flatnonzero(np.diff(sorted_buckets, prepend=-1, append=-1)) if len(sorted_buckets) else []
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield int(sorted_buckets[a]), slice(int(a), int(b))


def parse_chunk(row: dict, length: int, buckets: int) -> Parse:
    """Cut the documents of a chunk into phrases."""
    data = np.frombuffer(zstandard.decompress(row["data"]), np.uint8)
    ids = np.array([_LAST if i is None else i for i in row["ids"]], np.int64)
    ends = np.cumsum(np.array(row["sizes"], np.int64))
    none = np.empty(0, np.int64)
    if len(data) < length:
        return Parse(data, ids, ends, none, none, none, np.empty(0, np.uint64), None)
    rolling = RollingHash(data)
    grams = rolling.everywhere(GRAM)
    # Ordered by the upper half of the hash, then by place: equal strings agree on their trigger.
    least, span, reach = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64), 1, length - GRAM + 1
    while span * 2 <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(least) - reach + span], least[reach - span :])
    place = (least & _LOW).astype(np.int64)
    across = np.zeros(len(data) + 1, np.int32)  # strings that would cross into the next document
    np.add.at(across, np.maximum(ends - length + 1, np.append(0, ends[:-1])), 1)
    np.add.at(across, ends, -1)
    inside = np.cumsum(across[: len(place)]) == 0
    new = np.append(True, (place[1:] != place[:-1]) | ~inside[:-1])
    starts = np.flatnonzero(inside & new)
    stops = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)) + 1
    trigger = grams[place[starts]]
    bucket, rest = trigger % np.uint64(buckets), trigger // np.uint64(buckets) & _LOW
    slots, which = np.unique(bucket << np.uint64(32) | rest, return_inverse=True)
    return Parse(data, ids, ends, starts, stops - starts, which, slots, rolling)


def phrases_per_trigger(parse: Parse, length: int) -> np.ndarray:
    """How many different phrases the chunk has for each of its triggers."""
    found = np.bincount(parse.trigger, minlength=len(parse.slots))
    several = np.flatnonzero(found[parse.trigger] > 1)
    if len(several):
        trigger, counts = parse.trigger[several], parse.counts[several]
        text = parse.rolling.at(parse.starts[several], counts + length - 1) + counts.astype(np.uint64)
        order = np.lexsort((text, trigger))
        trigger, text = trigger[order], text[order]
        again = np.flatnonzero((trigger[1:] == trigger[:-1]) & (text[1:] == text[:-1]))
        found -= np.bincount(trigger[again], minlength=len(found))
    return found


@dataclass
class Dictionary:
    """The different phrases of a chunk whose triggers more than one document has, by bucket."""

    phrases: np.ndarray  # where they occur: indices into the parse
    entry: np.ndarray  # what occurs there: indices into the arrays below
    starts: np.ndarray  # one occurrence of each entry
    counts: np.ndarray
    firsts: np.ndarray  # smallest id among the entry's documents in this chunk
    buckets: np.ndarray


def build_dictionary(parse: Parse, masks: list[dict], length: int) -> Dictionary:
    """``masks`` tell, for each bucket, which of the chunk's triggers other chunks have too and which are frequent."""
    shared, frequent = np.zeros((2, len(parse.slots)), bool)
    known = {m["bucket"]: m for m in masks}
    slot_buckets = (parse.slots >> np.uint64(32)).astype(np.int64)
    for bucket, part in _buckets(slot_buckets):
        if bucket in known:
            for flags, mask in ((shared, "shared"), (frequent, "frequent")):
                flags[part] = np.unpackbits(np.frombuffer(known[bucket][mask], np.uint8), count=part.stop - part.start)
    owner = parse.owner
    low, high = np.full(len(shared), len(parse.ends)), np.full(len(shared), -1)
    np.minimum.at(low, parse.trigger, owner)
    np.maximum.at(high, parse.trigger, owner)
    phrases = np.flatnonzero((shared | (low < high))[parse.trigger])
    if not len(phrases):
        return Dictionary(*[np.empty(0, np.int64)] * 6)
    starts, counts, ids = parse.starts[phrases], parse.counts[phrases], parse.ids[owner[phrases]]
    text = parse.rolling.at(starts, counts + length - 1) + counts.astype(np.uint64)
    buckets = np.where(frequent, _APART, slot_buckets)[parse.trigger[phrases]]
    order = np.lexsort((ids, text, buckets))
    text, buckets = text[order], buckets[order]
    new = np.append(True, (text[1:] != text[:-1]) | (buckets[1:] != buckets[:-1]))
    entry = np.empty(len(order), np.int64)
    entry[order] = np.cumsum(new) - 1
    firsts = order[new]
    return Dictionary(phrases, entry, starts[firsts], counts[firsts], ids[firsts], buckets[new])


@dataclass
class Strings:
    """The different strings of a chunk's phrases with frequent triggers, in order of their fingerprints."""

    prints: np.ndarray
    firsts: np.ndarray  # smallest id among the string's documents in this chunk
    buckets: np.ndarray
    index: np.ndarray  # which string stands at each place of the phrases


def take_apart(parse: Parse, entries: Dictionary, part: slice, length: int, buckets: int) -> Strings:
    """The strings of ``part`` of the entries. Their buckets follow those of the triggers."""
    counts = entries.counts[part]
    prints, index = np.unique(parse.rolling.at(_ranges(entries.starts[part], counts), length), return_inverse=True)
    firsts = np.full(len(prints), _LAST)
    np.minimum.at(firsts, index, np.repeat(entries.firsts[part], counts))
    dealt = (prints >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return Strings(prints, firsts, dealt.astype(np.int64) + buckets, index)


def _pack(chunk_bytes: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made, ids, texts, held = TaskContext.get().partitionId(), 0, [], [], 0
        compress = zstandard.ZstdCompressor(1).compress

        def chunk() -> pa.RecordBatch:
            columns = [pa.array([part << 32 | made]), pa.array([ids], pa.list_(pa.int64()))]
            columns += [pa.array([[len(t) for t in texts]], pa.list_(pa.int64())), pa.array([compress(b"".join(texts))])]
            return pa.record_batch(columns, ["chunk", "ids", "sizes", "data"])

        for batch in batches:
            for i, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if ids and held + len(text) > chunk_bytes:
                    yield chunk()
                    made, ids, texts, held = made + 1, [], [], 0
                ids.append(i)
                texts.append(text)
                held += len(text)
        if ids:
            yield chunk()

    return pack


def _send_triggers(length: int, buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                parse = parse_chunk(row, length, buckets)
                rests, phrases = (parse.slots & _LOW).astype("<u4"), phrases_per_trigger(parse, length).astype("<u4")
                slot_buckets = (parse.slots >> np.uint64(32)).astype(np.int64)
                sent = [(b, row["chunk"], rests[p].tobytes(), phrases[p].tobytes()) for b, p in _buckets(slot_buckets)]
                if sent:
                    yield pa.record_batch([pa.array(c) for c in zip(*sent, strict=True)], ["bucket", "chunk", "rests", "phrases"])

    return send


def _find_shared(most: int):
    def find(table: pa.Table) -> pa.Table:
        """For the triggers that each chunk sent, whether another chunk sent them too, and whether
        they have more than ``most`` phrases in all."""
        rests, phrases = ([np.frombuffer(x.as_buffer(), "<u4") for x in table[name]] for name in ("rests", "phrases"))
        values, index, counts = np.unique(np.concatenate(rests), return_inverse=True, return_counts=True)
        common, frequent = values[counts > 1], values[np.bincount(index, np.concatenate(phrases)) > most]
        masks = [
            pa.array([np.packbits(np.isin(r, chosen, assume_unique=True)).tobytes() for r in rests], pa.binary())
            for chosen in (common, frequent)
        ]
        return pa.table([table["bucket"], table["chunk"], *masks], ["bucket", "chunk", "shared", "frequent"])

    return find


def _send_dictionary(length: int, buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                parse = parse_chunk(row, length, buckets)
                entries, sent = build_dictionary(parse, row["masks"] or [], length), []
                for bucket, part in _buckets(entries.buckets):
                    if bucket == _APART:
                        strings = take_apart(parse, entries, part, length, buckets)
                        for dealt, p in _buckets(strings.buckets):
                            prints = strings.prints[p].astype("<u8").tobytes()
                            sent.append((dealt, row["chunk"], strings.firsts[p].tobytes(), b"", prints))
                        continue
                    counts = entries.counts[part]
                    text = parse.data[_ranges(entries.starts[part], counts + length - 1)]
                    sent.append(
                        (bucket, row["chunk"], entries.firsts[part].tobytes(), counts.astype("<u4").tobytes(), text.tobytes())
                    )
                if sent:
                    names = ["bucket", "chunk", "firsts", "counts", "text"]
                    yield pa.record_batch([pa.array(c) for c in zip(*sent, strict=True)], names)

    return send


def _find_earliest(length: int, buckets: int):
    def find(table: pa.Table) -> pa.Table:
        """The strings of each chunk's entries that a document elsewhere has earlier than the chunk.

        Strings are numbered as they lie in the chunk's entries; neighbours with the same first document
        make up one run. Buckets from ``buckets`` on hold fingerprints of single strings in place of text.
        """

        def read(name: str, kind: str) -> list[np.ndarray]:
            return [np.frombuffer(x.as_buffer(), kind) for x in table[name]]

        firsts = read("firsts", "<i8")
        own = np.concatenate(firsts)
        if table["bucket"][0].as_py() >= buckets:
            suffix, held = np.concatenate(read("text", "<u8")), [len(f) for f in firsts]
        else:
            counts = [c.astype(np.int64) for c in read("counts", "<u4")]
            sizes, held = np.concatenate(counts), [c.sum() for c in counts]
            own = np.repeat(own, sizes)
            spans = sizes + length - 1
            at = _ranges(np.cumsum(spans) - spans, sizes)
            suffix = RollingHash(np.frombuffer(b"".join(x.as_py() for x in table["text"]), np.uint8)).at(at, length)
        order = np.argsort(suffix, kind="stable")
        begins = np.flatnonzero(np.append(True, np.diff(suffix[order]) != 0))
        best = np.empty_like(own)
        best[order] = np.repeat(np.minimum.reduceat(own[order], begins), np.diff(np.append(begins, len(own))))
        ends = np.cumsum(held)
        runs, docs = [], []
        for a, b in zip(np.append(0, ends[:-1]), ends, strict=True):
            earlier, first = best[a:b] < own[a:b], best[a:b]
            same = np.append(False, earlier[1:] & earlier[:-1] & (first[1:] == first[:-1]))
            starts = np.flatnonzero(earlier & ~same)
            stops = np.flatnonzero(earlier & ~np.append(same[1:], False)) + 1
            runs.append(np.stack([starts, stops], axis=1).astype("<u4").tobytes())
            docs.append(first[starts].astype("<i8").tobytes())
        return pa.table(
            {"bucket": table["bucket"], "chunk": table["chunk"], "runs": pa.array(runs, pa.binary()), "docs": pa.array(docs, pa.binary())}
        )

    return find


def _take_over(best: np.ndarray, answer: dict | None) -> None:
    """Set the first documents of the strings that other chunks have earlier."""
    if answer:
        runs = np.frombuffer(answer["runs"], "<u4").reshape(-1, 2).astype(np.int64)
        sizes = runs[:, 1] - runs[:, 0]
        best[_ranges(runs[:, 0], sizes)] = np.repeat(np.frombuffer(answer["docs"], "<i8"), sizes)


def _remove(length: int, buckets: int):
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                parse = parse_chunk(row, length, buckets)
                entries = build_dictionary(parse, row["masks"] or [], length)
                best = np.repeat(entries.firsts, entries.counts)
                begin = np.cumsum(entries.counts) - entries.counts
                answers = {a["bucket"]: a for a in row["answers"] or []}
                for bucket, part in _buckets(entries.buckets):
                    if bucket == _APART:
                        strings = take_apart(parse, entries, part, length, buckets)
                        for dealt, p in _buckets(strings.buckets):
                            _take_over(strings.firsts[p], answers.get(dealt))
                        best[begin[part.start] :] = strings.firsts[strings.index]
                    else:
                        _take_over(best[begin[part.start] :], answers.get(bucket))
                counts = entries.counts[entries.entry]
                own = np.repeat(parse.ids[parse.owner[entries.phrases]], counts)
                again = best[_ranges(begin[entries.entry], counts)] < own
                strings = _ranges(parse.starts[entries.phrases], counts)[again]
                cover = np.zeros(len(parse.data) + 1, np.int32)
                np.add.at(cover, strings, 1)
                np.add.at(cover, strings + length, -1)
                gone = np.cumsum(cover[:-1]) > 0
                out = []
                for i, start, end in zip(row["ids"], np.append(0, parse.ends[:-1]), parse.ends, strict=True):
                    cut = gone[start:end]
                    spans = [{"start": int(a), "end": int(b)} for a, b in zip(*_runs(cut), strict=True)] if cut.any() else []
                    out.append((i, int(end - start), spans, parse.data[start:end][~cut].tobytes()))
                columns = zip(*out, strict=True)
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["id", "n_bytes", "removed", "kept"])

    return remove


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text",
    chunk_bytes: int = CHUNK, bucket_bytes: int = BUCKET,
) -> DataFrame:
    """Cut out of every text what documents with smaller ids have already.

    A byte goes if it lies in a string of ``length`` bytes that also occurs in a document
    with a smaller id; overlaps count, and strings are looked up in the texts as they were
    given. Returns one row per row of ``docs``: the id, ``n_bytes`` of the text, ``removed``
    (spans of bytes, end exclusive) and ``kept``, the remaining bytes. NULL texts are
    empty. Rows without an id come after all others, and rows with equal ids do not count as
    earlier than each other.

    Strings are compared by 64-bit fingerprints. ``chunk_bytes`` and ``bucket_bytes`` set how much
    text a task works on at a time; they do not change the result.
    """
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    rows = docs.select(F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    chunks = stored(rows.mapInArrow(_pack(chunk_bytes), "chunk long, ids array<long>, sizes array<long>, data binary"), "chunks")
    size = chunks.agg(F.sum(F.expr("aggregate(sizes, 0L, (a, b) -> a + b)"))).first()[0] or 0
    buckets = -(-size // bucket_bytes) or 1

    triggers = chunks.mapInArrow(_send_triggers(length, buckets), "bucket long, chunk long, rests binary, phrases binary")
    most = bucket_bytes // (FREQUENT * length)
    masks = triggers.groupBy("bucket").applyInArrow(_find_shared(most), "bucket long, chunk long, shared binary, frequent binary")
    masks = stored(masks.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "shared", "frequent")).alias("masks")), "masks")
    marked = chunks.join(masks, "chunk", "left")

    entries = marked.mapInArrow(
        _send_dictionary(length, buckets), "bucket long, chunk long, firsts binary, counts binary, text binary"
    )
    answers = entries.groupBy("bucket").applyInArrow(
        _find_earliest(length, buckets), "bucket long, chunk long, runs binary, docs binary"
    )
    answers = answers.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "runs", "docs")).alias("answers"))
    spans = "array<struct<start: long, end: long>>"
    return marked.join(answers, "chunk", "left").mapInArrow(
        _remove(length, buckets), f"id long, n_bytes long, removed {spans}, kept binary"
    ).withColumnRenamed("id", id_col)
