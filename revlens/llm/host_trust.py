"""URL verdicts from host rules and from trust that spreads over links.

Rules decide the URLs they fit. For the others, trust flows along links from
hosts with allowed pages, and distrust flows against the links from hosts with
blocked pages, each by the share of these pages: who links to a blocked host is
suspect, while a blocked host's link to somebody says nothing about them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.text import read_table, stored
from revlens.session import ensure_checkpoint_dir

# (host, path): a rule fits a host and all its subdomains where the URL's path starts with the rule's.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both parts of a URL; empty for NULL and for text without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, URL, i), F.lit(""))
    return lower_ascii(part(1)), part(2)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or NULL."""
    fitting = []
    for rule in sorted(rules, key=len, reverse=True):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def host_links(pages: DataFrame, host: str, html: str) -> DataFrame:
    """``src, dst, weight``: how many pages of one host link to another."""
    linked = F.explode(F.array_distinct(F.transform(F.regexp_extract_all(html, F.lit(LINK), F.lit(1)), lower_ascii)))
    return (
        pages.where(F.col(html).contains("//"))
        .select(F.col(host).alias("src"), linked.alias("dst"))
        .where("src != '' AND src != dst")
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def spread(seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """``side, host, score``: personalised PageRank of each side's seeds over its own links.

    ``seeds`` has (side, host, mass), ``links`` (side, src, dst, weight). Mass
    moves on from host to host, damped each time; the score is all that has
    passed through a host. It ends when no host of either side receives more
    than ``tolerance`` of its own score, so every host that links reach has one,
    whatever else the table holds. A host without links ends its mass there,
    which scales every score alike.
    """
    ensure_checkpoint_dir(seeds.sparkSession)
    total = links.groupBy("side", "src").agg(F.sum("weight").alias("total"))
    steps = stored(links.join(total, ["side", "src"]).withColumn("share", damping * F.col("weight") / F.col("total")), "links")
    scores = seeds.select("side", "host", F.col("mass").alias("score"), F.col("mass").alias("moving")).checkpoint(eager=True)
    most = 1.0
    while most > tolerance:
        arriving = (
            steps.select("side", F.col("src").alias("host"), "dst", "share")
            .join(scores.where("moving > 0"), ["side", "host"])
            .select("side", F.col("dst").alias("host"), (F.col("moving") * F.col("share")).alias("moving"))
        )
        scores = (
            scores.select("side", "host", "score", F.lit(0.0).alias("moving"))
            .unionByName(arriving.withColumn("score", F.col("moving")))
            .groupBy("side", "host")
            .agg(F.sum("score").alias("score"), F.sum("moving").alias("moving"))
            .checkpoint(eager=True)
        )
        most = scores.where("score > 0").agg(F.max(F.col("moving") / F.col("score"))).first()[0] or 0.0
    return scores.select("side", "host", "score")


def judge_urls(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    rules: dict[str, str] = RULES,
    most_distrust: float = 0.5,
) -> DataFrame:
    """``id, host, path, rule, verdict, trust, distrust`` for every page.

    A host starts with the share of its pages that rules allow as trust, and
    with the share that they block as distrust. Without a rule, a URL is blocked
    if distrust makes up more than ``most_distrust`` of its host's score; hosts
    that neither reaches are allowed. Where rules block fewer than half of a
    host's pages, that alone does not count against its other pages. NULL URLs
    have an empty host, which is no host of the graph; repeated pages are judged
    alike.
    """
    host, path = host_and_path(F.col(url_column))
    placed = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    ruled = placed.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    table = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.lit(None).cast("map<string,string>")
    ruled = ruled.withColumn("by_rule", F.when(F.col("rule").isNotNull(), F.get(F.array(table), F.lit(0))[F.col("rule")]))
    hosts = ruled.where("host != ''").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), *(F.count_if(F.col("by_rule") == v).alias(v) for v in ("allow", "block"))
    )
    hosts = stored(hosts.select("host", *((F.col(v) / F.col("n")).alias(v) for v in ("allow", "block"))), "host-shares")
    seeds = hosts.select(F.lit("trust").alias("side"), "host", F.col("allow").alias("mass")).unionByName(
        hosts.select(F.lit("distrust").alias("side"), "host", F.col("block").alias("mass"))
    )
    links = stored(host_links(pages.select(host.alias("host"), F.col(html_column).alias("html")), "host", "html"), "host-links")
    both = links.select(F.lit("trust").alias("side"), "src", "dst", "weight").unionByName(
        links.select(F.lit("distrust").alias("side"), F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    )
    score = lambda name: F.coalesce(F.sum(F.when(F.col("side") == name, F.col("score"))), F.lit(0.0)).alias(name)
    spread_scores = spread(seeds.where("mass > 0"), both).groupBy("host").agg(score("trust"), score("distrust"))
    scores = stored(spread_scores.join(hosts.select("host", "block"), "host", "left"), "host-scores")
    against = F.col("distrust") - F.when(F.col("block") < 0.5, F.col("block")).otherwise(0.0)
    blocked = against > most_distrust * (F.col("trust") + against)
    verdict = F.coalesce("by_rule", F.when(blocked, "block").otherwise("allow"))
    return ruled.join(scores, "host", "left").select(
        F.col("id").alias(id_column), "host", "path", "rule", verdict.alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of all pages of the folder."""
    return judge_urls(read_table(spark, folder, "pages"))
