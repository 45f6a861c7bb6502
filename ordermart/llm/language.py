"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones. The vector of a
three-letter sequence binds (multiplies) the vectors of its letters, permuted
by their places; a text or a language bundles (adds) the vectors of all its
sequences. A text gets the language whose vector has the largest cosine with
its own.

Bundling is linear, so the product of a text's vector with a language's is the
sum, over the text's sequences, of each sequence's product with the language.
Those products are computed once per model, and texts are compared without
writing out their vectors. Sequence vectors are nearly orthogonal, so a text's
vector has the length that its sequence counts have, times a constant.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = 40  # 0 between words, 1-26 for a-z, the rest shared by all other letters
GRAMS = SYMBOLS**3
DIMENSIONS = 4096
SEED = 7
UNDETERMINED = "und"


@cache
def _alphabet() -> np.ndarray:
    """The symbol of every code point."""
    table = np.zeros(0x110000, np.uint8)
    others = SYMBOLS - 27
    for point in range(len(table)):
        if chr(point).isalpha():
            table[point] = 27 + point % others
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return table


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter sequences of a text and how often each occurs."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    symbols = _alphabet()[points].astype(np.int32)
    if not symbols.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    symbols = np.concatenate(([0], symbols, [0]))
    grams = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
    grams = grams[symbols[1:-1] > 0]  # centred on a letter
    if len(grams) < 4096:
        return np.unique(grams, return_counts=True)
    counts = np.bincount(grams)
    found = np.flatnonzero(counts)
    return found, counts[found]


def _sequence_vectors(grams: np.ndarray) -> np.ndarray:
    letters = np.random.default_rng(SEED).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    return first[grams // SYMBOLS**2] * second[grams // SYMBOLS % SYMBOLS] * letters[grams % SYMBOLS]


@dataclass(frozen=True)
class LanguageProfiles:
    """Languages and each letter sequence's product with their unit vectors."""

    languages: tuple[str, ...]
    products: np.ndarray  # (GRAMS, languages), per dimension

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and the cosine with it, no less than 0."""
        grams, counts = gram_counts(text)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        cosines = counts @ self.products[grams] / np.sqrt((counts.astype(float) ** 2).sum())
        best = int(np.argmax(cosines))
        return self.languages[best], float(np.clip(cosines[best], 0, 1))


def _count_by_language(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}

    def flush() -> Iterator[pd.DataFrame]:
        for lang, counts in totals.items():
            found = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "gram": found, "n": counts[found]})
        totals.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            grams, counts = gram_counts(text)
            if lang not in totals:
                if len(totals) == 64:
                    yield from flush()
                totals[lang] = np.zeros(GRAMS, np.int64)
            totals[lang][grams] += counts
    yield from flush()


def fit_profiles(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageProfiles:
    """Learn a vector for every language of ``labelled``.

    Rows with a NULL language or text teach nothing. The driver receives one
    count per language and letter sequence, at most ``GRAMS`` for each language.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counted = rows.mapInPandas(_count_by_language, "lang string, gram long, n long")
    sums = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(sums["lang"].unique()))
    weights = np.zeros((len(languages), GRAMS), np.float32)
    weights[[languages.index(x) for x in sums["lang"]], sums["gram"]] = sums["n"]
    blocks = [np.arange(at, min(at + 4000, GRAMS)) for at in range(0, GRAMS, 4000)]
    bundles = np.zeros((len(languages), DIMENSIONS), np.float32)
    for block in blocks:
        bundles += weights[:, block] @ _sequence_vectors(block)
    bundles /= np.linalg.norm(bundles, axis=1, keepdims=True)
    products = np.concatenate([_sequence_vectors(block) @ bundles.T for block in blocks])
    return LanguageProfiles(languages, products / np.sqrt(DIMENSIONS))


def language_of(text: Column, profiles: LanguageProfiles) -> Column:
    """Struct ``(lang, score)`` of each text.

    ``und`` with score 0 for NULL, for texts without a letter, and for every
    text if no language was learned.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def has_letters(text: Column) -> Column:
    """Whether a text has a letter of any script; false for NULL."""

    @F.pandas_udf("boolean")
    def check(texts: pd.Series) -> pd.Series:
        return pd.Series([len(gram_counts(t)[0]) > 0 for t in texts], dtype=bool)

    return check(text)
