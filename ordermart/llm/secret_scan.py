"""Find secrets in texts, scanning each content only once per rule version.

A ledger remembers which contents (by SHA-256) were scanned with which version
of which rule, and what was found. New versions of a corpus, or new rules, scan
only the pairs that the ledger lacks; findings are then joined back to every
row that has the content. Everything is a DataFrame expression or join; no
Python runs on the executors.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from pyspark.sql.utils import AnalysisException

from ordermart.sources.scratch import scratch_root, stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    Raise ``version`` when pattern, group or length change, so that contents are scanned anew.
    """

    kind: str
    version: int
    pattern: str
    group: int
    least: int


RULES = (
    Rule(
        "assign", 1,
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2, 12,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", 1, r"[0-9a-f]{16,}", 0, 16),
)
LEDGER_SCHEMA = "blob string, kind string, version int, spans array<struct<start: int, end: int>>"


def blob_id(text: Column) -> Column:
    """Content address of a text; NULL counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def ledger_for(spark: SparkSession, source: str) -> str:
    """The lasting ledger of one source, on the storage that all executors share."""
    return f"{scratch_root(spark)}/secret-ledgers/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """What was scanned so far; empty if the folder does not exist yet."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(folder).select("blob", "kind", "version", "spans")
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)


def _pieces(rule: Rule) -> Column:
    """Each match of a rule with the text before it, as lengths in code points."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    groups = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    between = F.split(text, rule.pattern, -1)
    return F.when(
        text.rlike(rule.pattern),
        F.transform(
            F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("gap"), matches.alias("match"), groups.alias("part")),
            lambda x: F.struct(
                F.length(x["gap"]).alias("gap"),
                F.length(x["match"]).alias("length"),
                (F.length(x["part"]) >= rule.least).alias("holds"),
            ),
        ),
    )


def scan_unseen(docs: DataFrame, folder: str, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the contents of ``docs`` that the ledger in ``folder`` lacks, and append the results.

    Contents that occur in many rows are scanned once. Each scan writes a folder of its own below
    the ledger's, so calls that overlap don't disturb each other. Repeating a call that
    was lost on the way scans only what it had not yet written.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    blobs = docs.select(blob_id(text).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    seen = read_ledger(spark, folder).groupBy("blob").agg(
        F.collect_set(F.concat_ws("@", "kind", "version")).alias("seen")
    )
    open_rules = blobs.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array()))
    unseen = [~F.array_contains("seen", f"{r.kind}@{r.version}") for r in rules]
    scans = F.array(
        *(
            F.when(
                new,
                F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), _pieces(r).alias("pieces")),
            )
            for r, new in zip(rules, unseen, strict=True)
        )
    )
    scanned = (
        open_rules.where(reduce(Column.__or__, unseen))
        .select("blob", F.explode(scans).alias("scan"))
        .where("scan IS NOT NULL")
        .select("blob", "scan.kind", "scan.version", F.posexplode_outer("scan.pieces").alias("place", "piece"))
    )
    # A match ends where all gaps and matches up to it end.
    order = W.partitionBy("blob", "kind").orderBy("place").rowsBetween(W.unboundedPreceding, 0)
    end = F.sum(F.col("piece.gap") + F.col("piece.length")).over(order).cast("int")
    (
        scanned.withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("piece.length"))
        .groupBy("blob", "kind", "version")
        .agg(F.sort_array(F.collect_list(F.when(F.col("piece.holds"), F.struct("start", "end")))).alias("spans"))
        .write.parquet(f"{folder}/scan={uuid4().hex}")
    )


def _findings(spark: SparkSession, folder: str, rules: tuple[Rule, ...]) -> DataFrame:
    """Contents with secrets under the given rule versions: ``(blob, spans)``.

    They are stored, so that a join with them knows their size and can split a content with very many copies.
    """
    current = F.create_map(*(F.lit(x) for k, r in enumerate(rules) for x in (f"{r.kind}@{r.version}", k)))
    ranked = F.expr("transform(spans, s -> struct(s.start AS start, rank, s.end AS end, kind))")
    found = (
        read_ledger(spark, folder)
        .where("size(spans) > 0")
        .withColumn("rank", F.try_element_at(current, F.concat_ws("@", "kind", "version")))
        .where("rank IS NOT NULL")
        .dropDuplicates(["blob", "rank"])
        .groupBy("blob")
        .agg(F.sort_array(F.flatten(F.collect_list(ranked))).alias("spans"))
    )
    return stored(found, "secret-findings")


def find_secrets(
    docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Secrets of every row of ``docs``, by way of the ledger in ``folder``.

    Returns the id and ``spans``, an array of ``(start, rank, end, kind)`` in code
    points with the end exclusive, sorted by start and then by the rules' order
    (``rank``). Rows without findings have an empty array; NULL texts are empty.
    """
    scan_unseen(docs, folder, text_col, rules)
    rows = docs.select(F.col(id_col), blob_id(F.col(text_col)).alias("blob"))
    none = F.expr("CAST(array() AS array<struct<start: int, rank: int, end: int, kind: string>>)")
    found = _findings(docs.sparkSession, folder, rules)
    return rows.join(found, "blob", "left").select(id_col, F.coalesce("spans", none).alias("spans"))


def mask_secrets(
    docs: DataFrame, folder: str, mask: str = "[SECRET]", text_col: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """``docs`` with every secret replaced by ``mask``; overlapping ones by one mask.

    All other text, all rows and all columns stay. NULL texts stay NULL.
    """
    scan_unseen(docs, folder, text_col, rules)
    found = _findings(docs.sparkSession, folder, rules)
    text, row = F.col(f"row.{text_col}"), F.struct(*docs.columns).alias("row")
    # Walk over the spans: keep the text up to each, then mask it, unless an earlier mask covers its start.
    walked = F.aggregate(
        "spans",
        F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda done, s: F.struct(
            F.when(
                s["start"] >= done["at"],
                F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mask)),
            )
            .otherwise(done["out"])
            .alias("out"),
            F.greatest(done["at"], s["end"]).alias("at"),
        ),
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))),
    )
    masked = F.when(F.col("spans").isNotNull() & text.isNotNull(), walked).otherwise(text)
    return (
        docs.select(blob_id(F.col(text_col)).alias("blob"), row)
        .join(found, "blob", "left")
        .select(*(masked.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns))
    )
