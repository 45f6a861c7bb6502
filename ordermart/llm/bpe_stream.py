"""Byte-level BPE as a streaming transducer that needs little memory for any text.

How far the right context of a token can change it follows from the list of merges
alone: a merge can only be lost to an earlier merge with its right neighbour, which
depends on still earlier merges in turn. The longest such chain is the lookahead.
A text is read in short pieces. Tokens further from the end of what has been read
than the lookahead are final and leave at once; only the rest is kept. Decoding keeps no more than
the bytes of an unfinished character.

NULL counts as an empty text, and an empty text has no tokens. Very long texts, even
without any white space, take no more working memory than short ones, apart from the result.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.llm.bpe import SPLIT_PATTERN

FEED = 1024  # characters read at a time
# The split pattern looks at most three characters ahead: for 're, or for what follows white space.
SPLIT_AHEAD = 3 * 4
# Text that begins here would be split as a contraction, which it is not after a sign.
FALSE_CONTRACTION = regex.compile(r"(?<=[^\s\p{L}\p{N}])'(?:s|t|re|ve|m|ll|d)")


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Bytes after a token that can decide whether it stays, for merges in order of priority.

    ``reach`` has, for each token, how far the merges known so far look that could take it
    for the left half of a longer one; ``formed``, how far one must look to know that
    the token comes about at all.
    """
    reach: dict[str, int] = {}
    formed: dict[str, int] = {}
    for left, right in merges:
        needed = max(reach.get(right, 0), formed.get(right, 0))
        formed[left + right] = max(needed, formed.get(left + right, 0))
        reach[left] = max(reach.get(left, 0), len(right) + needed)
    return max([0, *reach.values(), *formed.values()])


class StreamingTokenizer:
    """Encodes and decodes with a byte-level BPE file of the tokenizers library.

    With ``special`` the file's special tokens are recognised in texts, as the library
    does by default; otherwise their strings are ordinary text.
    """

    def __init__(self, tokenizer_file: str, special: bool = True, feed: int = FEED):
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        model, splitter = spec["model"], spec["pre_tokenizer"] or {}
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        made = [model["vocab"][a + b] for a, b in merges]
        if spec["normalizer"] or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or made != sorted(made):
            raise ValueError(f"{tokenizer_file} is not plain byte-level BPE with ids in order of its merges")
        letters = byte_letters()
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, t)): n for t, n in model["vocab"].items() if t not in added}
        self._special = added if special else {}
        self._flat = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self._special)
        self._allowed, self._feed = set(self._special), feed
        self.lookahead = sufficient_lookahead(merges) + SPLIT_AHEAD + max([0, *(len(t.encode()) for t in self._special)])
        tokens = {n: t for t, n in ranks.items()} | {n: t.encode() for t, n in added.items()}
        known = [tokens.get(n, b"") for n in range(max(tokens) + 2)]  # the last one stands for all unknown ids
        self._size = np.array([len(t) for t in known])
        self._start = np.cumsum(self._size) - self._size
        self._bytes = np.frombuffer(b"".join(known), np.uint8)

    def _ids(self, text: str) -> np.ndarray:
        return self._flat.encode_to_numpy(text, allowed_special=self._allowed, disallowed_special=())

    def _settle(self, text: str) -> tuple[np.ndarray, str]:
        """Ids that no text to come can change, and the rest of ``text``."""
        ids, data = self._ids(text), text.encode()
        ends = np.cumsum(self._size[ids])
        for final in range(int(np.searchsorted(ends, len(data) - self.lookahead, "right")), 0, -1):
            cut = int(ends[final - 1])
            if data[cut] & 0xC0 == 0x80:  # inside a character
                continue
            rest = data[cut:].decode()
            if rest[0] != "'" or not FALSE_CONTRACTION.match(text, len(text) - len(rest)):
                return ids[:final], rest
        return ids[:0], text

    def encode_stream(self, parts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of the joined ``parts``, each as soon as nothing that follows can change it."""
        held = ""
        for part in parts:
            if held:
                settled, held = self._settle(held)
                yield settled
            held += part
        yield self._ids(held)

    def encode(self, text: str) -> np.ndarray:
        """Ids (unsigned 32-bit) of a whole text."""
        parts = (text[n : n + self._feed] for n in range(0, len(text), self._feed))
        return np.concatenate([*self.encode_stream(parts)]).astype("<u4", copy=False)

    def decode_stream(self, parts: Iterable[np.ndarray]) -> Iterator[str]:
        """Text of the joined ids. Unknown ids count as nothing, broken characters as U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for part in parts:
            ids = np.minimum(part, len(self._size) - 1)
            size = self._size[ids]
            ends = np.cumsum(size)
            at = np.repeat(self._start[ids] - ends + size, size) + np.arange(size.sum())
            yield state.decode(self._bytes[at].tobytes())
        yield state.decode(b"", final=True)

    def decode(self, ids: np.ndarray) -> str:
        return "".join(self.decode_stream(ids[n : n + self._feed] for n in range(0, len(ids), self._feed)))


@cache
def tokenizer_for(tokenizer_file: str, special: bool = True, feed: int = FEED) -> StreamingTokenizer:
    """One tokenizer for each Python worker."""
    return StreamingTokenizer(tokenizer_file, special, feed)


def encoded(text: Column, tokenizer_file: str, special: bool = True) -> Column:
    """Token ids of each text as little-endian unsigned 32-bit integers (binary).

    ``tokenizer_file`` must exist at the same path on every executor.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        tokenizer = tokenizer_for(tokenizer_file, special)
        return pa.array([tokenizer.encode(t.as_py() or "").tobytes() for t in texts], pa.binary())

    # Spark copies deterministic functions into every expression that uses their result.
    return encode.asNondeterministic()(text)


def decoded(tokens: Column, tokenizer_file: str) -> Column:
    """The text of token ids in the form that ``encoded`` gives; empty for NULL."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        tokenizer = tokenizer_for(tokenizer_file)
        return pa.array([tokenizer.decode(np.frombuffer(x.as_py() or b"", "<u4")) for x in lists], pa.string())

    return decode(tokens)
