"""The corpus operators applied to the tables of a folder.

Every job takes ``(spark, source_folder)``; the folder holds one Parquet table
per name. Results carry ids, counts and digests, so that they stay small and
can be compared between runs.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import (
    bpe, bpe_stream, chat, decontaminate, hard_negatives, language, neighbours, passages,
    secret_scan, simhash, token_files, url_filter, whitening,
)
from ordermart.llm.vectors import is_complete, usual_length, whole_steps
from ordermart.sources.scratch import scratch_root, stored

URL_RULES = [
    (url_filter.BLOCK, "net/"),
    (url_filter.ALLOW, "example.net/en/"),
    (url_filter.BLOCK, "example.com/de/"),
    (url_filter.ALLOW, "org/fr/"),
]


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_read(spark, folder, "documents"), width=3, radius=2)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, places, and a digest of the places."""
    found = secret_scan.find_secrets(_read(spark, folder, "documents"), secret_scan.ledger_for(spark, folder))
    places = F.expr("array_join(transform(spans, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    def count(kind: str):
        return F.expr(f"CAST(size(filter(spans, s -> s.kind = '{kind}')) AS long)").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, ("assign", "access", "hex")), F.sha2(places, 256).alias("base_sha256"), places.alias("spans")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations for training and read the result back: one row each."""
    template = chat.ChatTemplate()
    segments = stored(chat.format_conversations(turns, template), "chat")
    return chat.summarise_segments(segments, template).withColumnRenamed("conv", "conv_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_filter.filter_pages(_read(spark, folder, "pages"), url_filter.rule_table(spark, URL_RULES))


def held_out(doc_id) -> F.Column:
    """The third of all documents that language profiles never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = _read(spark, folder, "documents")
    profiles = language.fit_profiles(docs.where(~held_out(docs["doc_id"])))
    guess = language.language_of(F.col("text"), profiles)
    return docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), guess.alias("guess")).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def _vocabulary(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and list where each document lies."""
    tokens = token_files.encode_texts(
        _read(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"), end_id=2
    )
    target = f"{scratch_root(spark)}/token-files-{uuid4().hex}"
    token_files.write_token_files(stored(tokens, "tokens"), target)
    return token_files.read_token_files(spark, target).select(
        F.col("id").alias("doc_id"),
        "start",
        (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode it again, and digest both."""
    ranks = _vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.tokenize(_read(spark, folder, "documents").select("doc_id", "text"), ranks, ids_col="ids")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.token_bytes(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows for every twentieth embedding."""
    return neighbours.nearest_neighbours(_read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    docs, items = _read(spark, folder, "documents").select("doc_id", "text"), _read(spark, folder, "benchmark")
    found = decontaminate.match_benchmark(docs, items, window=10).select("doc_id", "found.*")
    hit = F.expr("aggregate(hits, 0L, (n, h) -> n + h.end - h.start)")
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("matches").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("matches.item"), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document has left once passages of earlier documents are cut out."""
    cut = passages.remove_repeated_passages(_read(spark, folder, "documents"), length=50)
    return cut.select(
        "doc_id",
        "n_bytes",
        F.expr("aggregate(removed, 0L, (n, r) -> n + r.end - r.start)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four principal components, one row each, with the figures of the fit.

    Components are counted in steps of 1/256. ``deviation`` is the squared distance from the
    mean times the squared number of different vectors; NULL where that exceeds a long.
    """
    rows = _read(spark, folder, "embeddings")
    rows = rows.where(is_complete(F.col("embedding"), usual_length(rows, "embedding")))
    rows = rows.select("vec_id", whole_steps(F.col("embedding"), 256).alias("x"))
    model = whitening.fit_whitening(rows, "x", components=4)
    sums = F.lit([int(s) for s in model.sums]).cast("array<long>")
    away = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.count)), s))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, a: F.try_add(total, F.try_multiply(a, a)))
    coordinates = rows.select("vec_id", deviation.alias("deviation"), F.posexplode(model.whitened(F.col("x"))).alias("k", "whitened"))
    return coordinates.select(
        "vec_id",
        (F.col("k") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), F.col("k")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def hard_negative_pairs(rows: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth embedding, scored in whole steps of 1/256."""
    found = hard_negatives.mine_hard_negatives(
        rows.withColumn("embedding", whole_steps(F.col("embedding"), 256)), F.col("vec_id") % 50 == 0
    )
    return found.withColumns({c: F.col(c).cast("long") for c in ("positive_score", "negative_score")})


def streamed_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document in a stream, decode it again, and digest both."""
    vocabulary = _vocabulary("byte_bpe_50k.json")
    tokens = bpe_stream.encoded(F.col("text"), vocabulary).alias("tokens")
    return _read(spark, folder, "documents").select("doc_id", tokens).select(
        "doc_id",
        (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(bpe_stream.decoded(F.col("tokens"), vocabulary).cast("binary"), 256).alias("decoded_sha256"),
    )
