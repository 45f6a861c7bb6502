"""Byte-level BPE encoding as a tree reduction, and decoding.

A long text is encoded in halves, recursively, and neighbours are joined. Only
a window around the seam has to be encoded again: it grows on both sides until
it reaches places where no token can ever cross, so that the tokens outside it
are certain to stay. Decoding concatenates the bytes of halves up the same tree.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Ends of letters, of digits, and of anything before white space: no alternative
# of the split pattern matches across them, and none looks ahead past them.
SEAM = regex.compile(r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=\S)(?=\s)")
LEAF = 16_384  # characters encoded in one go
WINDOW = 64  # characters looked at on each side of a seam, at first


def load_ranks(lines: Iterator[bytes]) -> dict[bytes, int]:
    """Token bytes and ranks from lines of base64 and number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class TreeEncoder:
    """Encodes and decodes by the ranks of one vocabulary file."""

    def __init__(self, rank_file: str, leaf: int = LEAF):
        with open(rank_file, "rb") as lines:
            ranks = load_ranks(lines)
        self._leaf = leaf
        self._flat = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._bytes = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str) -> list[int]:
        """Token ids of a text, as if it had been encoded in one piece."""
        if len(text) <= self._leaf:
            return self._flat.encode_ordinary(text)
        half = len(text) // 2
        left, right = text[:half], text[half:]
        return self._join(left, self.encode(left), right, self.encode(right))

    def _join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """Ids of ``left + right``, encoding anew only between the nearest fixed places."""
        window, start = WINDOW, None
        while start is None:
            at = max(0, len(left) - window)
            places = [m.start() for m in SEAM.finditer(left, at + 1)]
            start = places[-1] if places else 0 if at == 0 else None
            window *= 2
        window, end = WINDOW, None
        while end is None:
            place = SEAM.search(right, 1, window)
            end = place.start() if place and place.start() < window - 1 else len(right) if window > len(right) else None
            window *= 2
        before = len(left_ids) - len(self._flat.encode_ordinary(left[start:]))
        after = len(self._flat.encode_ordinary(right[:end]))
        return left_ids[:before] + self._flat.encode_ordinary(left[start:] + right[:end]) + right_ids[after:]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of all tokens, joined pairwise."""
        if len(ids) <= self._leaf:
            return b"".join(map(self._bytes.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@cache
def _encoder(rank_file: str) -> TreeEncoder:
    """One encoder for each Python worker."""
    return TreeEncoder(rank_file)


def token_ids(text: Column, rank_file: str) -> Column:
    """Token ids (array of int) of each text; NULL counts as empty.

    ``rank_file`` must exist at the same path on every executor.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(rank_file)
        ids = [np.array(encoder.encode(t.as_py() or ""), np.int32) for t in texts]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))

    return encode(text)


def token_bytes(ids: Column, rank_file: str) -> Column:
    """The text's UTF-8 bytes from its token ids; empty for NULL."""

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        encoder = _encoder(rank_file)
        return pa.array([encoder.decode(x.as_py() or []) for x in lists], pa.binary())

    return decode(ids)


def tokenize(docs: DataFrame, rank_file: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with token ids in place of the text. An existing column ``ids_col`` is replaced."""
    kept = [c for c in docs.columns if c not in (text_col, ids_col)]
    return docs.select(*kept, token_ids(F.col(text_col), rank_file).alias(ids_col))
