"""URL filter: rules first, then trust and distrust spread over the graph of hosts.

Rules name a host and a path; the longest that fits a URL decides.  Pages without a rule get
their host's verdict.  Personalised PageRank starts from the hosts that rules allow and follows
links; a second one starts from the hosts that rules block and follows links backwards, since
who links to bad hosts is suspect.  A host is blocked if distrust has more than a given share of
the two, and allowed without any evidence.

Every domain above a host is part of the graph, linked both ways with the level below, so
hosts under a shared domain pass on trust and distrust.  Top-level domains are not: anyone may
register a name there.  A null URL, or one without ``://``, has an empty host and path, which no
rule fits.  Every row gives one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.shared import if_small, lower_ascii, written

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""

# Numeric addresses have no domains above them, and a name has at most 253 characters.
HAS_DOMAINS = r"size(split(host, '[.]')) > 2 AND length(host) <= 253 AND NOT host RLIKE r'[.][0-9]+(:[0-9]*)?$'"
LEVELS = """transform(sequence(2, size(split(host, '[.]')) - 1), k -> struct(
    substring_index(host, '.', -k - 1) AS below, substring_index(host, '.', -k) AS above))"""

# (verdict, host, path): the host and all its subdomains, where the path starts so.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
DAMPING = 0.85
STEPS_A_WRITE = 8
EDGES_A_TASK = 100_000
TOLERANCE = 1e-6  # share of all trust, or distrust, that may still move when steps end
MOST_DISTRUST = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    url = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(url, ADDRESS, 1)), F.regexp_extract(url, ADDRESS, 2)


def by_rules(rules: Sequence[tuple[str, str, str]], pick: Column | str) -> Column:
    """``pick`` ('rule' or 'verdict') of the longest rule that fits host and path, else null."""
    found = None
    for verdict, host, path in sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1]))):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        value = F.lit(verdict if pick == "verdict" else host + path)
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return F.lit(None).cast("string") if found is None else found


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, weight) between different hosts, from absolute links and domain levels."""
    linked = (pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all(
        F.coalesce("html", F.lit("")), F.lit(LINK), F.lit(1))).alias("target"))
        .select("source", lower_ascii(F.col("target")).alias("target"))
        .groupBy("source", "target").agg(F.count("*").cast("double").alias("weight")))
    hosts = pages.select("host").unionByName(linked.select(F.col("target").alias("host"))).distinct()
    levels = (hosts.filter(F.expr(HAS_DOMAINS)).select(F.explode(F.expr(LEVELS)).alias("l")).select("l.*").distinct()
              .select(F.explode(F.array(F.struct(F.col("below").alias("source"), F.col("above").alias("target")),
                                        F.struct(F.col("above").alias("source"), F.col("below").alias("target"))))
                      .alias("l")))
    return (linked.unionByName(levels.select("l.*", F.lit(1.0).alias("weight")))
            .filter("source <> target AND source <> '' AND target <> ''")
            .groupBy("source", "target").agg(F.sum("weight").alias("weight")))


def settled(before: DataFrame, after: DataFrame) -> bool:
    """Whether the scores of neither kind changed by more than the tolerance in all."""
    both = (after.select("kind", "host", "score", F.col("score").alias("change"))
            .unionByName(before.select("kind", "host", F.lit(0.0).alias("score"), (-F.col("score")).alias("change"))))
    moved = (both.groupBy("kind", "host").agg(F.sum("score").alias("score"), F.abs(F.sum("change")).alias("change"))
             .groupBy("kind").agg(F.sum("score").alias("score"), F.sum("change").alias("change")))
    return moved.filter(F.col("change") > TOLERANCE * F.col("score")).isEmpty()


def spread_trust(links: DataFrame, seeds: DataFrame, steps: int | None = None) -> DataFrame:
    """(host, trust, distrust) by personalised PageRank from ``seeds`` (host, trust, distrust).

    Both kinds share each step's join: trust along the links, distrust against them.  Steps
    are repeated until the scores hardly change, or ``steps`` times if given.
    """
    ways = links.select(F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("source").alias("at"), F.col("target").alias("to"), "weight"),
        F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("at"), F.col("source").alias("to"), "weight"),
    )).alias("w")).select("w.*")
    leaving = ways.groupBy("kind", "at").agg(F.sum("weight").alias("all"))
    ways = written(ways.join(leaving, ["kind", "at"])
                   .select("kind", "at", "to", (F.col("weight") / F.col("all")).alias("share")), "ways")
    start = written(seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "seed")).filter("seed > 0"), "seeds")
    total = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    given = start.select("kind", "host", (F.col("seed") * (1 - DAMPING)).alias("score"))
    scores = start.select("kind", "host", F.col("seed").alias("score"))
    tasks = 1 + ways.count() // EDGES_A_TASK  # many steps follow, so few edges shouldn't be dealt to many tasks
    before, step = scores, 0
    while step != steps:
        step += 1
        passed = (scores.withColumnRenamed("host", "at").join(ways, ["kind", "at"])
                  .select("kind", F.col("to").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("score")))
        scores = given.unionByName(passed).groupBy("kind", "host").agg(F.sum("score").alias("score")).coalesce(tasks)
        if step % STEPS_A_WRITE == 0:
            scores = written(scores, "scores")
            if steps is None and settled(before, scores):
                break
            before = scores
    return scores.groupBy("host").agg(total("trust"), total("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
               most_distrust: float = MOST_DISTRUST) -> DataFrame:
    """page_id, host, path, rule, verdict, trust and distrust for every row of ``pages``.

    ``pages`` has page_id, url and html.
    """
    host, path = host_and_path(F.col("url"))
    parsed = (pages.select("page_id", host.alias("host"), path.alias("path"), "html")
              .withColumn("rule", by_rules(rules, "rule")).withColumn("ruled", by_rules(rules, "verdict")))
    links = written(host_links(parsed), "host-links")
    share = lambda verdict: F.avg((F.coalesce("ruled", F.lit("")) == verdict).cast("double"))
    seeds = (parsed.filter("host <> ''").groupBy("host")
             .agg(share("allow").alias("trust"), share("block").alias("distrust")))
    scores = written(spread_trust(links, seeds), "host-scores")
    judged = parsed.drop("html").join(if_small(scores), "host", "left").fillna(0.0, ["trust", "distrust"])
    suspect = F.col("distrust") > most_distrust * (F.col("trust") + F.col("distrust"))
    return judged.select("page_id", "host", "path", "rule",
                         F.coalesce("ruled", F.when(suspect, "block").otherwise("allow")).alias("verdict"),
                         "trust", "distrust")
