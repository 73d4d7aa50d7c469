"""Accept or reject URLs by rules, and where none fits by how their characters read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlab.llm.skew import join_facts
from txlab.sources import fresh_dir, table

#: Host, slash, start of the path.  A rule also covers subdomains; the longest that fits wins.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

BEFORE, AFTER = "\u0002", "\u0003"  # pad a URL so that its start and end count as characters


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or NULL."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _grams(url: Column, order: int) -> Column:
    """Every character of a URL's part after the scheme, each with the ``order`` before it."""
    rest = F.lower(F.regexp_replace(url, r"(?s)^.*?://", ""))
    padded = F.concat(F.lit(BEFORE * order), rest, F.lit(AFTER))
    return F.transform(F.sequence(F.lit(1), F.char_length(rest) + 1), lambda i: F.substring(padded, i, F.lit(order + 1)))


def markov_ratios(counts: DataFrame, order: int) -> DataFrame:
    """The log-likelihood ratio of each gram's last character after the rest of it.

    ``counts(gram, allow, block)`` holds how often accepted and rejected URLs have each
    gram of ``order + 1`` characters.  For either side the estimate after a context blends
    what followed it with the estimate after the context without its first character, the
    more so the more different characters followed it (Witten-Bell), down to a uniform one.
    """
    sides = ("allow", "block")
    lower = None
    for k in range(order + 1):
        grams = counts.groupBy(F.substring("gram", order + 1 - k, k + 1).alias("g")).agg(
            *[F.sum(s).alias(s) for s in sides]
        )
        grams = grams.withColumn("context", F.substring("g", 1, k))
        contexts = grams.groupBy("context").agg(
            *[F.sum(s).alias(f"{s}_all") for s in sides], *[F.count_if(F.col(s) > 0).alias(f"{s}_kinds") for s in sides]
        )
        level = grams.join(contexts, "context")
        if lower is None:
            level = level.select("*", *[F.lit(1 / 256).alias(f"{s}_lower") for s in sides])
        else:
            shorter = lower.select(F.col("g").alias("short"), *[F.col(f"{s}_p").alias(f"{s}_lower") for s in sides])
            level = level.join(shorter, F.substring("g", 2, k) == F.col("short"))

        def blended(s: str) -> Column:
            seen = F.col(f"{s}_all") + F.col(f"{s}_kinds")
            p = (F.col(s) + F.col(f"{s}_kinds") * F.col(f"{s}_lower")) / seen
            return F.when(seen > 0, p).otherwise(F.col(f"{s}_lower"))

        lower = level.select("g", *[blended(s).alias(f"{s}_p") for s in sides])
    return lower.select(F.col("g").alias("gram"), F.log(F.col("allow_p") / F.col("block_p")).alias("ratio"))


def calibrated_threshold(scores: DataFrame, bins: int = 2000) -> float:
    """The score that best splits ``scores(label, score)`` into allow at or above it and block below.

    Best is the highest mean of both sides' accuracy, read off a histogram over [-5, 5]; the
    threshold lies midway between the scores that it parts.
    Zero where either label is missing.
    """
    place = F.greatest(F.lit(0), F.least(F.lit(bins), F.floor((F.col("score") + 5) / 10 * bins)))
    rows = (
        scores.groupBy(place.alias("bin"))
        .agg(F.count_if(F.col("label") == "allow").alias("allow"), F.count_if(F.col("label") == "block").alias("block"))
        .orderBy("bin")
        .collect()  # at most bins + 1 rows
    )
    allow, block = sum(r["allow"] for r in rows), sum(r["block"] for r in rows)
    if not allow or not block:
        return 0.0
    best, at, below_allow, below_block, last = 0.5, 0.0, 0, 0, 0
    for r in rows:
        right = (1 - below_allow / allow + below_block / block) / 2
        if right > best:
            best, at = right, (last + r["bin"]) / 2 / bins * 10 - 5
        below_allow, below_block, last = below_allow + r["allow"], below_block + r["block"], r["bin"] + 1
    return at


def judge_urls(urls: DataFrame, rules: dict[str, str], order: int = 4) -> DataFrame:
    """A verdict for every row of ``urls(page_id, url, ...)``: page_id, host, path, rule, verdict, score.

    URLs that a rule decides teach two character models, one of accepted and one of
    rejected URLs; each distinct URL counts once.  The others are allowed if the mean
    log-likelihood ratio of their characters reaches a threshold set on a fifth of the
    ruled URLs, which the models don't see.  A NULL or empty URL scores zero, as does any
    URL when no rule fits anything; without evidence a URL is allowed.  Repeated rows get
    the same verdict.
    """
    spark = urls.sparkSession
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    pages = urls.select("page_id", "url", host.alias("host"), path.alias("path"))
    pages = pages.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruling = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    distinct = (
        pages.where(F.col("url") != "")
        .select("url", ruling[F.col("rule")].alias("label"))
        .distinct()
        .select(F.xxhash64("url").alias("key"), "label", (F.crc32(F.col("url").cast("binary")) % 5 == 0).alias("held"), "url")
    )
    grams = distinct.select("key", "label", "held", F.explode(_grams(F.col("url"), order)).alias("gram"))
    counted = grams.groupBy("gram").agg(
        *[F.count_if((F.col("label") == s) & ~F.col("held")).alias(s) for s in ("allow", "block")], F.count("*").alias("n")
    )
    counts_path, ratios_path, scores_path = [fresh_dir(spark, f"url-{name}") for name in ("grams", "ratios", "scores")]
    counted.write.parquet(counts_path)
    counts = spark.read.schema(counted.schema).parquet(counts_path)
    ratios = markov_ratios(counts, order).join(counts.select("gram", "n"), "gram")
    ratios.write.parquet(ratios_path)
    ratios = spark.read.schema(ratios.schema).parquet(ratios_path)
    scored = join_facts(grams, ratios, ["gram"], "n").groupBy("key").agg(
        F.avg("ratio").alias("score"), F.first("label").alias("label"), F.first("held").alias("held")
    )
    scored.write.parquet(scores_path)
    scores = spark.read.schema(scored.schema).parquet(scores_path)
    threshold = calibrated_threshold(scores.where("held and label is not null"))
    score = F.coalesce("score", F.lit(0.0))
    learned = F.when((score >= threshold) | F.col("score").isNull(), "allow").otherwise("block")
    return (
        pages.withColumn("key", F.xxhash64("url"))
        .join(scores.select("key", "score"), "key", "left")
        .select("page_id", "host", "path", "rule", F.coalesce(ruling[F.col("rule")], learned).alias("verdict"), score.alias("score"))
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict on the URL of every page."""
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), RULES)
