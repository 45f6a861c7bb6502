"""Allow or block web addresses by rules and by what they are aliases of.

A rule names a host and the start of a path. It fits the host and all its
subdomains; the longest fitting rule decides. An address that no rule fits
takes over the decision for its aliases: addresses joined to it by redirects or
canonical links, over any number of steps.

Everything is a DataFrame expression or join; no Python runs on the executors.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.components import connected_components

ALLOW, BLOCK = "allow", "block"
# Query parameters that say where a visitor came from, not what the page is.
TRACKING = r"(?:utm_[a-z]+|ref|gclid|fbclid)=[^&#]*"
CANONICAL = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
REFRESH = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
# A character reference, or what lies between two.
MARKUP_PIECE = r"(?s)&#0*[0-9]{1,7};|&#[xX]0*[0-9a-fA-F]{1,6};|&[a-zA-Z][a-zA-Z0-9]*;|&|[^&]+"
NAMED_CHARACTERS = json.dumps({f"&{name}": text for name, text in html5.items() if name.endswith(";")})


def host_of(url: Column) -> Column:
    """Host after the first ``://``, A-Z lower-cased; empty without one."""
    return F.translate(
        F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
    )


def path_of(url: Column) -> Column:
    """Path between host and query; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules given as ``(action, "host/path")``."""
    rows = [(a, r.partition("/")[0], "/" + r.partition("/")[2], r) for a, r in rules]
    return spark.createDataFrame(rows, "action string, rule_host string, rule_path string, rule string")


def unescaped(markup: Column) -> Column:
    """Text of an attribute's markup: ``&amp;``, ``&#38;`` and the like become characters."""
    named = F.from_json(F.lit(NAMED_CHARACTERS), "map<string, string>")

    def character(piece: Column) -> Column:
        digits = F.regexp_extract(piece, "^&#[xX]?([0-9a-fA-F]+);$", 1)
        point = F.when(piece.rlike("^&#[xX]"), F.conv(digits, 16, 10)).otherwise(digits).cast("long")
        valid = point.between(1, 0xD7FF) | point.between(0xE000, 0x10FFFF)
        numbered = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(point), 8, "0")), "UTF-32")).otherwise("\ufffd")
        return (
            F.when(piece.rlike("^&#.*;$"), numbered)
            .when(piece.rlike("^&.*;$"), F.coalesce(F.try_element_at(named, piece), piece))
            .otherwise(piece)
        )

    pieces = F.regexp_extract_all(markup, F.lit(MARKUP_PIECE), F.lit(0))
    return F.when(markup.contains("&"), F.array_join(F.transform(pieces, character), "")).otherwise(markup)


def without_dots(url: Column) -> Column:
    """The address with the steps ``.`` and ``..`` of its path taken."""
    parts = [F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)([^?#]*)(.*)$", n) for n in (1, 2, 3)]
    steps = F.split(F.regexp_replace(parts[1], r"(?<=/)(\.\.?)$", "$1/"), "/")
    taken = F.aggregate(
        F.slice(steps, 2, F.size(steps)),
        F.array().cast("array<string>"),
        lambda path, step: F.when(step == "..", F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0))))
        .when(step == ".", path)
        .otherwise(F.concat(path, F.array(step))),
    )
    dotted = url.rlike(r"(?s)^.*?://[^/?#]*(?:/[^?#]*)?/\.\.?(?:[/?#]|$)")
    return F.when(dotted, F.concat(parts[0], F.lit("/"), F.array_join(taken, "/"), parts[2])).otherwise(url)


def resolved(link: Column, page: Column) -> Column:
    """The full address that ``link`` means on the page with the address ``page``."""
    origin = F.regexp_extract(page, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_extract(page, r"(?s)^.*?://[^/?#]*(?:[^?#]*/)?", 0)
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.regexp_extract(page, r"(?s)^(.*?:)//", 1), link))
        .when(link.startswith("/"), F.concat(origin, link))
        .when(link.startswith("?"), F.concat(F.regexp_extract(page, r"(?s)^.*?://[^?#]*", 0), link))
        .when(link.startswith("#"), F.concat(F.regexp_extract(page, "(?s)^[^#]*", 0), link))
        .when(folder == origin, F.concat(origin, F.lit("/"), link))
        .otherwise(F.concat(folder, link))
    )


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links ``(a, b)`` between addresses of one page.

    They come from canonical links and immediate redirects in the markup, read relative
    to the page's address, and from the address itself: without its fragment and
    tracking parameters it names the same page.
    """
    url, html = F.col(url_col), F.coalesce(html_col, F.lit(""))
    canonical = F.regexp_extract(
        F.regexp_extract(html, CANONICAL, 0), r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1
    )
    redirect = F.regexp_extract(
        F.regexp_extract(html, REFRESH, 0), r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", 1
    )
    bare = F.regexp_replace(url, "(?s)#.*$", "")
    bare = F.regexp_replace(bare, rf"(?<=[?&]){TRACKING}&?", "")
    bare = F.regexp_replace(bare, "[?&]$", "")
    # Each step is a lambda, so that the next one uses its value and does not repeat its expression.
    written = F.transform(F.filter(F.array(canonical, redirect), lambda x: x != ""), unescaped)
    full = F.transform(F.transform(written, lambda x: resolved(x, url)), without_dots)
    return (
        pages.where(url.contains("://"))
        .select(url.alias("a"), F.explode(F.concat(full, F.array(bare))).alias("b"))
        .where("b LIKE '%://%' AND a <> b")
    )


def judge_urls(urls: DataFrame, rules: DataFrame, links: DataFrame, url_col: str = "url") -> DataFrame:
    """Judge every distinct address of ``urls`` and ``links``.

    Returns ``(url, host, path, rule, verdict)``. ``rule`` is the longest rule that
    fits, or NULL. Without a rule, an address is blocked if an alias is blocked
    by a rule and none is allowed by one; else it is allowed. If an allowing and
    a blocking rule are equally long, the allowing one counts. NULL and text without
    ``://`` have an empty host and path and are allowed.
    """
    known = urls.select(F.col(url_col).alias("url"))
    ends = links.toDF("a", "b").select(F.explode(F.array("a", "b")).alias("url"))
    parts = known.unionByName(ends).distinct().select(
        "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")
    )
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")
    )
    fits = (
        parts.where("host <> ''")
        .select("url", "path", F.explode(suffixes).alias("rule_host"))
        .join(rules, "rule_host")
        .where(F.col("path").startswith(F.col("rule_path")))
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule"), F.col("action") == ALLOW, "rule", "action")).alias("best"))
        .select("url", "best.rule", "best.action")
    )
    groups = connected_components(links).withColumnRenamed("node", "url")
    group_actions = (
        groups.join(fits, "url")
        .groupBy("component")
        .agg(F.min("action").alias("group_action"))  # "allow" sorts before "block"
    )
    inherited = groups.join(group_actions, "component").select("url", "group_action")
    return (
        parts.join(fits, "url", "left")
        .join(inherited, "url", "left")
        .select("url", "host", "path", "rule", F.coalesce("action", "group_action", F.lit(ALLOW)).alias("verdict"))
    )


def filter_pages(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """The verdict on every page: ``id_col, host, path, rule, verdict``, one row per row of ``pages``."""
    judged = judge_urls(pages, rules, page_links(pages, url_col, html_col), url_col)
    judged = judged.where("url IS NOT NULL")
    return pages.select(id_col, F.col(url_col).alias("url")).join(judged, "url", "left").select(
        id_col,
        F.coalesce("host", F.lit("")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"),
    )
