"""Turn raw documents into clean, tokenized training data, stage by stage.

Every stage takes ``(spark, docs, folder)`` and works on all that the stage before it
kept. All but the last return the columns of ``documents``. ``run`` stores the
result of each stage, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import bpe, decontaminate, language, secret_scan, simhash
from ordermart.sources.scratch import scratch_root, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any text in a language; labels of the others teach the profiles.

    Without a single label no language can be told, and all texts with a letter stay.
    """
    profiles = language.fit_profiles(docs)
    if not profiles.languages:
        return docs.where(language.has_letters(F.col("text")))
    return docs.where(language.language_of(F.col("text"), profiles)["lang"] != language.UNDETERMINED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_first_of_group(docs, width=3, radius=2)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), window=10)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask passwords, access keys and the like, and count the characters anew."""
    ledger = f"{scratch_root(spark)}/secret-ledger-{uuid4().hex}"
    return secret_scan.mask_secrets(docs, ledger).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each text by its token ids."""
    return bpe.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_text),
    ("secrets", hide_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
