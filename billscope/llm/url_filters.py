"""Allow or block web pages by url rules and, where none fits, by the company
that their host keeps.

Hosts are linked by the hyperlinks of their pages and, both ways, to the domains
above them.  Trust starts at hosts with allowed pages and follows links
(personalised PageRank); distrust starts at hosts with blocked pages and follows
links backwards, to those that point at them.  A host is blocked if too much of
what reaches it is distrust.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from billscope.sinks.tables import store_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)\bhref\s*=\s*["']?\s*[a-z][a-z0-9+.-]*://([^/?#"'\s>]+)"""

#: Domains whose names below belong to different owners: second levels of country
#: domains, and services that host anybody's pages.
SHARED_DOMAINS = (
    r"(ac|co|com|edu|go|gob|gouv|gov|ltd|me|mil|ne|net|nom|or|org|plc|sch)\.[a-z]{2}",
    r"(appspot|blogspot|herokuapp|neocities|tumblr|weebly|wixsite|wordpress)\.(com|org)",
    r"(github|gitlab)\.io", r"(azurewebsites|cloudfront)\.net", r"(netlify|vercel|web)\.app", r"pages\.dev",
)


def url_host(url: Column | str) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and path start to verdict) that fits, as a
    struct of length, ``rule`` and ``verdict``; null if none does."""
    fits = []
    for rule, verdict in rules.items():
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start),
                           F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.greatest(*fits) if len(fits) > 1 else fits[0]


def domain_links(hosts: DataFrame) -> DataFrame:
    """``source`` and ``target`` from every ``host`` to the domain above it, from
    there to the next, and so on up to the last two labels.  Numeric addresses
    have no domain, and SHARED_DOMAINS link nobody."""
    labels = F.split("host", r"\.")

    def name(first: Column) -> Column:
        return F.array_join(F.slice(labels, first, F.size(labels)), ".")

    steps = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 2, F.lit(1))),
                        lambda i: F.struct(name(i).alias("source"), name(i + 1).alias("target")))
    return hosts.where(~F.col("host").rlike(r"(^|\.)[0-9]+(:[0-9]*)?$")).select(F.inline(steps)) \
        .where(F.col("source").rlike(r"^[^.]") & F.col("target").rlike(r"^[^.]+\.[^.]")) \
        .where(~F.col("target").rlike(rf"^({'|'.join(SHARED_DOMAINS)})(:[0-9]*)?$")).distinct()


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``weight`` of the links between different
    hosts.  A host's own pages count their links; each domain above it, with
    pages or without, counts one."""
    own = pages.where("host <> ''")
    linked = own.select("host", F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("target")) \
        .select(F.col("host").alias("source"), F.translate("target", _UPPER, _LOWER).alias("target")).where("source <> target")
    linked = store_table(linked.groupBy("source", "target").agg(F.count(F.lit(1)).cast("double").alias("weight")), "hyperlinks")
    above = domain_links(own.select("host").unionByName(linked.select(F.col("target").alias("host"))).distinct())
    both = above.unionByName(above.select(F.col("target").alias("source"), F.col("source").alias("target")))
    return linked.unionByName(both.withColumn("weight", F.lit(1.0))).groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _by_host(scores: DataFrame) -> DataFrame:
    return scores.groupBy("host").agg(*[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k)
                                        for k in ("trust", "distrust")])


def largest_change(before: DataFrame, after: DataFrame) -> float:
    """How far any host's share of distrust moved between two tables of scores;
    1 if trust or distrust reached a host for the first time."""
    sums = [F.coalesce(F.sum(F.when((F.col("late") == late) & (F.col("kind") == kind), F.col("score"))), F.lit(0.0)).alias(f"{kind}{late}")
            for late in (0, 1) for kind in ("trust", "distrust")]
    both = before.withColumn("late", F.lit(0)).unionByName(after.withColumn("late", F.lit(1))).groupBy("host").agg(
        *sums, (F.sum("late") * 2 > F.count(F.lit(1))).alias("fresh"))
    moved = F.abs(F.expr("try_divide(distrust1, trust1 + distrust1) - try_divide(distrust0, trust0 + distrust0)"))
    return both.agg(F.max(F.when(F.col("fresh"), 1.0).otherwise(moved))).first()[0] or 0.0


def propagate(links: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int | None = None,
              tolerance: float = 1e-4) -> DataFrame:
    """``trust`` and ``distrust`` of every host that any reaches.

    ``seeds`` has ``host`` and its share of both.  Each round is one join and
    one sum over the host links; both kinds travel together, each along its own
    direction.  Rounds go on until eight of them reach no further host and move
    no host's share of distrust by more than ``tolerance``, or for exactly
    ``rounds`` if given."""
    ways = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), "target", "weight").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("target"), "weight"))
    total = ways.groupBy("kind", "host").agg(F.sum("weight").alias("total"))
    ways = store_table(ways.join(total, ["kind", "host"]).select(
        "kind", "host", "target", (F.col("weight") / F.col("total")).alias("share")), "links")
    start = store_table(seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "seed")).where("seed > 0"), "seeds")
    seeded = start.withColumn("score", F.col("seed") * (1 - damping)).select("kind", "host", "score")

    def after(scores: DataFrame, times: int) -> DataFrame:
        return reduce(lambda now, _: seeded.unionByName(now.join(ways, ["kind", "host"]).select(
            "kind", F.col("target").alias("host"), (F.col("score") * F.col("share") * damping).alias("score")))
            .groupBy("kind", "host").agg(F.sum("score").alias("score")), range(times), scores)

    if rounds is not None:
        return _by_host(after(seeded, rounds))
    scores, change = seeded, 1.0
    while change > tolerance:
        before, scores = scores, store_table(after(scores, 8), "scores")
        change = largest_change(before, scores)
    return _by_host(scores)


def filter_urls(pages: DataFrame, rules: dict[str, str], most_distrust: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block),
    ``trust`` and ``distrust`` of every page (``page_id``, ``url``, ``html``).

    ``rules`` maps a host and the start of a path (``example.org/en/``) to a
    verdict; one fits its host and all below it, and the longest wins.  Other
    pages are blocked if more than ``most_distrust`` of their host's trust and
    distrust is distrust; a host that neither reaches is allowed.  A null url,
    or one without ``://``, has an empty host and path and is allowed.
    """
    host, path = F.col("host"), F.col("path")
    placed = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"), "html")
    judged = placed.withColumn("found", matching_rule(host, path, rules))
    counts = judged.where("host <> ''").groupBy("host").agg(
        F.count(F.when(F.col("found.verdict") == "allow", 1)).alias("trust"),
        F.count(F.when(F.col("found.verdict") == "block", 1)).alias("distrust"))
    reached = propagate(host_links(placed), counts.withColumns({k: F.col(k).cast("double") for k in ("trust", "distrust")}))
    return judged.drop("html").join(reached, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("distrust") > most_distrust * (F.col("trust") + F.col("distrust")), "block")
                   .otherwise("allow")).alias("verdict"), "trust", "distrust")
