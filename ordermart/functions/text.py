"""Text parsing helpers: quoted numeric ids, space-separated records, remarks."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A whole-string integer, optionally signed: what a quoted id must hold.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def trimmed_int(c: Column) -> Column:
    """Quoted number to int, blanks around it ignored; NULL if not an integer."""
    t = F.trim(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def strict_cast(c: Column, dtype: str, what: str) -> Column:
    """Cast that fails the job on a value it cannot convert, whatever the
    session's ANSI setting (NULL stays NULL)."""
    converted = c.try_cast(dtype)
    return F.when(c.isNull() | converted.isNotNull(), converted).otherwise(
        F.raise_error(F.concat(F.lit(f"not a valid {what}: "), c.cast("string")))
    )


def strip_trailing_spaces(c: Column) -> Column:
    """Remove trailing space characters only (leading ones are kept)."""
    return F.regexp_replace(c, " +$", "")


def split_fields(c: Column) -> Column:
    """Split on single spaces; an empty line yields no fields at all."""
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, " "))


@F.pandas_udf(StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode NFKC normal form (Spark has no built-in for it)."""
    return s.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else v)


def normalize_remark(c: Column) -> Column:
    """NFKC-normalise, lower-case, collapse every white-space run, trim.

    NFKC runs first so full-width letters and spaces fold before the case and
    blank rules apply. ``\\s`` in Java regex misses some Unicode blanks, so the
    class below names them explicitly.
    """
    folded = F.lower(nfkc(c))
    return F.trim(F.regexp_replace(folded, r"[\s\u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+", " "))
