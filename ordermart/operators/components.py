"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.sources.scratch import stored


def _is_star_forest(links: DataFrame) -> bool:
    """Whether every node has one link upwards or is a root, never both."""
    ends = links.select(
        F.explode(
            F.array(
                F.struct(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("root")),
                F.struct(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("root")),
            )
        ).alias("end")
    ).select("end.*")
    seen = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("root").alias("root"))
    return seen.where("up > 1 OR (up > 0 AND root > 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` with the smallest node it can reach.

    ``links`` has two columns of one orderable type; direction, repeats, NULLs
    and links of a node to itself do not matter. Returns ``(node, component)``
    with one row per node that has a link to another node.

    Alternates two steps until only stars are left: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Both are
    a pre-aggregated minimum and a join, so a node with very many links is
    spread over tasks. Each round is written to shared storage.
    """
    a, b = (F.col(c) for c in links.columns)
    links = stored(
        links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
        "links",
    )
    while not _is_star_forest(links):
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            links.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        nearest = both.groupBy("node").agg(F.min("other").alias("least"))
        upper = (
            both.join(nearest, "node")
            .where("other > node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
            .distinct()
        )
        lowest = upper.groupBy("high").agg(F.min("low").alias("root"))
        links = stored(
            upper.join(lowest, "high")
            .select(F.explode(F.array("high", "low")).alias("high"), F.col("root").alias("low"))
            .where("high <> low")
            .distinct(),
            "links",
        )
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
