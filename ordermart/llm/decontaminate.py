"""Find benchmark passages in training documents with suffix arrays.

Every batch of documents is a shard with its own suffix array over words. Each
suffix of every benchmark item is looked up in it by binary search, which gives
all places where the item's next ``window`` words occur verbatim; neighbouring
places add up to the longest matches.

The benchmark goes to every executor in blocks of bounded size, one after the
other; documents are not shuffled.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.sources.scratch import stored

BLOCK_CHARS = 32_000_000  # of the benchmark, at executors at a time
# Words are digits, letters, and everything beyond ASCII; A-Z count as a-z.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)
_MATCHES = pa.struct([("item", pa.string()), ("start", pa.int64()), ("length", pa.int64())])
_SPANS = pa.struct([("start", pa.int64()), ("end", pa.int64())])
RESULT = (
    "struct<n_words: long, hits: array<struct<start: long, end: long>>, "
    "matches: array<struct<item: string, start: long, length: long>>>"
)


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text; none for NULL."""
    return (text or b"").translate(_WORD_BYTES).split()


def longest_matches(found: pd.DataFrame) -> pd.DataFrame:
    """Each item's longest match in each text, the first of equally long ones."""
    found = found.sort_values(["text", "item", "length", "start"], ascending=[True, True, False, True])
    return found.drop_duplicates(["text", "item"])


def _keys(words: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort alike."""
    return np.ascontiguousarray(words, ">u4").view(f"S{4 * words.shape[1]}").ravel()


class BenchmarkSearch:
    """The suffixes of benchmark items, to be looked up in shards of documents."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self._window, self._numbers = window, {}
        texts = [[self._numbers.setdefault(w, len(self._numbers) + 1) for w in words_of(t)] for _, t in items]
        starts, owners = [], []
        for owner, words in enumerate(texts):
            for at in range(max(1, len(words) - window + 1) if words else 0):
                starts.append(words[at : at + window])
                owners.append((owner, at))
        self._names = np.array([name for name, _ in items], object)
        self._owner, self._at = (np.array(x, np.int64) for x in (zip(*owners, strict=True) if owners else ([], [])))
        self._length = np.array([len(s) for s in starts], np.int64)
        self._shortest = int(self._length.min(initial=window))
        padded = np.zeros((len(starts), window), np.uint32)
        for row, start in zip(padded, starts, strict=True):
            row[: len(start)] = start
        self._from = _keys(padded)
        beyond = np.where(np.arange(window) < self._length[:, None], padded, np.uint32(0xFFFFFFFF))
        self._until = _keys(beyond)
        pairs = padded[:, :-1].astype(np.uint64) << np.uint64(32) | padded[:, 1:]
        self._pairs = np.unique(pairs[padded[:, 1:] > 0]) if len(pairs) else np.empty(0, np.uint64)

    def number(self, text: bytes | None) -> np.ndarray:
        """Number of each word; 0 for words that no item has."""
        words = words_of(text)
        return np.fromiter(map(self._numbers.get, words, repeat(0)), np.uint32, len(words))

    def _suffix_array(self, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted suffixes, to the depth of a window, and where they start.

        Only suffixes that begin with the shortest window's worth of the items' words and word pairs
        can match any item; the rest are left out.
        """
        places = np.flatnonzero(shard[: len(shard) - self._window])
        pairs = shard[:-1].astype(np.uint64) << np.uint64(32) | shard[1:]
        for ahead in range(self._shortest - 1):
            pair = pairs[places + ahead]
            near = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
            places = places[self._pairs[near] == pair]
        keys = _keys(shard[places[:, None] + np.arange(self._window)])
        order = np.argsort(keys, kind="stable")
        return keys[order], places[order]

    def search(self, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences as pairs of a place in the shard and an item suffix."""
        keys, places = self._suffix_array(shard)
        low, high = np.searchsorted(keys, self._from, "left"), np.searchsorted(keys, self._until, "right")
        counts = high - low
        suffix = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(len(suffix)) - np.repeat(np.cumsum(counts) - counts, counts)
        return places[np.repeat(low, counts) + within], suffix

    def matches(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, pd.DataFrame]:
        """Word counts, a flag for each word that is hit, and each item's longest match in each text.

        The flags of all texts are joined, each text's followed by gaps of ``window`` flags.
        """
        gap = np.zeros(self._window, np.uint32)
        numbered = [self.number(t) for t in texts]
        counts = np.array([len(n) for n in numbered], np.int64)
        shard = np.concatenate([x for n in numbered for x in (n, gap)]) if numbered else gap
        hit = np.zeros(len(shard) + 1, np.int64)
        if not len(self._from):
            return counts, hit[:-1] > 0, pd.DataFrame(columns=["text", "item", "start", "length"])
        place, suffix = self.search(shard)
        np.add.at(hit, place, 1)
        np.add.at(hit, place + self._length[suffix], -1)
        # Occurrences of an item's neighbouring suffixes at neighbouring places are one match.
        owner, diagonal = self._owner[suffix], place - self._at[suffix]
        order = np.lexsort((place, diagonal, owner))
        place, owner, diagonal, length = place[order], owner[order], diagonal[order], self._length[suffix][order]
        first = np.append(True, (owner[1:] != owner[:-1]) | (diagonal[1:] != diagonal[:-1]) | (place[1:] != place[:-1] + 1))
        begin = np.flatnonzero(first[: len(place)])
        last = np.append(begin[1:], len(place)) - 1 if len(begin) else begin
        starts = np.cumsum(counts + self._window) - counts - self._window
        text = np.searchsorted(starts, place[begin], "right") - 1
        found = pd.DataFrame(
            {"text": text, "item": self._names[owner[begin]], "start": place[begin] - starts[text],
             "length": place[last] + length[last] - place[begin]}
        )
        return counts, np.cumsum(hit[:-1]) > 0, longest_matches(found)


def _lists(values: pa.Array, owners: np.ndarray, count: int) -> pa.Array:
    ends = np.searchsorted(owners, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), values)


def _scan(search: BenchmarkSearch, window: int):
    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        counts, hit, found = search.matches(texts.to_pylist())
        starts = np.cumsum(counts + window) - counts - window
        before = earlier.to_pylist()
        for start, known in zip(starts, before, strict=True):
            for span in (known or {}).get("hits") or ():
                hit[start + span["start"] : start + span["end"]] = True
        edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
        begin, end = edges[::2], edges[1::2]
        text = np.searchsorted(starts, begin, "right") - 1
        spans = pa.StructArray.from_arrays([pa.array(begin - starts[text]), pa.array(end - starts[text])], fields=list(_SPANS))
        known = [(n, m["item"], m["start"], m["length"]) for n, k in enumerate(before) for m in (k or {}).get("matches") or ()]
        if known:
            found = longest_matches(pd.concat([pd.DataFrame(known, columns=found.columns), found]))
        columns = [pa.array(found["item"], pa.string()), *(pa.array(found[c].astype("int64"), pa.int64()) for c in ("start", "length"))]
        matches = pa.StructArray.from_arrays(columns, fields=list(_MATCHES))
        return pa.StructArray.from_arrays(
            [pa.array(counts), _lists(spans, text, len(counts)), _lists(matches, found["text"].to_numpy(np.int64), len(counts))],
            ["n_words", "hits", "matches"],
        )

    return scan


def match_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text", out_col: str = "found",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``docs`` with a struct ``out_col`` that says what each text shares with the benchmark.

    ``n_words`` counts the words; ``hits`` are the runs of words inside occurrences of ``window``
    consecutive item words (of the whole item, if it is shorter), as start and exclusive end;
    ``matches`` holds, for each item found, its longest verbatim match. NULL texts and items
    have no words. Items with the same id count as one item; an existing ``out_col`` is replaced.
    """
    items = benchmark.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).cast("binary").alias("text"))
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = -(-chars // BLOCK_CHARS) or 1
    docs = docs.withColumn(out_col, F.lit(None).cast(RESULT))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        scan = _scan(BenchmarkSearch([(r["id"] or "", r["text"]) for r in part], window), window)
        docs = (docs if block == 0 else stored(docs, "benchmark")).withColumn(out_col, scan(F.col(text_col).cast("binary"), out_col))
    return docs


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that share no ``window`` words in a row with any benchmark item."""
    found = "benchmark_matches"
    while found in docs.columns:
        found += "_"
    return match_benchmark(docs, benchmark, window, text_col, found).where(F.size(f"{found}.hits") == 0).select(*docs.columns)
