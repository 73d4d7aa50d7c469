"""Find secrets in texts, joining parts of a credential that are weak evidence alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlab.llm.text import computed_once
from txlab.sources import table

#: What is reported wherever it stands: pattern, the group whose length counts, its least length.
STRONG = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: What is reported only beside its complement: account names, mixed letters and digits, service addresses.
WEAK = {
    "identifier": (
        r"""(?i:client_?id|user_?name|account_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]+""",
        0,
        6,
    ),
    "opaque": (
        r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}",
        0,
        20,
    ),
    "endpoint": (r"""(?:https?|s3|jdbc:[a-z]+|postgresql|mysql|mongodb)://[^\x20\x09-\x0D"'<>]+""", 0, 10),
}
#: The part of a credential that each kind can be.
ROLES = {
    "assign": "secret",
    "access": "identifier",
    "hex": "secret",
    "identifier": "identifier",
    "opaque": "secret",
    "endpoint": "endpoint",
}
ORDER = [*STRONG, *WEAK]
SPAN = "array<struct<start:int,rank:int,end:int>>"


def find_spans(text: Column, kind: str) -> Column:
    """Leftmost non-overlapping matches of a kind as (start, rank, end) in code points, end exclusive."""
    pattern, group, least = (STRONG | WEAK)[kind]
    regex = F.lit(pattern)
    sizes = F.zip_with(
        F.regexp_extract_all(text, regex, F.lit(0)),
        F.regexp_extract_all(text, regex, F.lit(group)),
        lambda whole, part: F.struct(F.char_length(whole).alias("whole"), F.char_length(part).alias("part")),
    )
    # What lies between the matches tells where each starts.
    steps = F.zip_with(F.split(text, pattern), sizes, lambda gap, m: F.struct(F.char_length(gap).alias("gap"), m.alias("m")))

    def step(acc: Column, x: Column) -> Column:
        start = acc.at + x.gap
        end = start + x.m.whole
        span = F.struct(start.alias("start"), F.lit(ORDER.index(kind)).alias("rank"), end.alias("end"))
        return F.struct(
            end.alias("at"), F.when(x.m.part >= least, F.concat(acc.out, F.array(span))).otherwise(acc.out).alias("out")
        )

    none = F.array().cast(SPAN)
    zero = F.struct(F.lit(0).alias("at"), none.alias("out"))
    found = F.aggregate(F.filter(steps, lambda x: x.m.isNotNull()), zero, step, lambda acc: acc.out)
    return F.when(text.rlike(pattern), found).otherwise(none)


def _linked(docs: DataFrame, scope: int) -> DataFrame:
    """Weak candidates whose complement lies within ``scope`` code points, per (id, digest) of a text.

    The distance is the gap between two spans, none where they overlap.  Candidates are
    joined on the text and the cells they touch of a grid of that width, so each meets only
    the few that fit beside it, however many the text holds.
    """
    parts = docs.select(
        "id", "digest", F.array_sort(F.concat("strong", *[find_spans(F.col("text"), k) for k in WEAK])).alias("parts")
    )
    weak_rank = len(STRONG)
    several = F.size(F.array_distinct(F.transform("parts", lambda p: p["rank"]))) > 1
    rows = (
        computed_once(parts)
        .where(several & F.exists("parts", lambda p: p["rank"] >= weak_rank))
        .select("id", "digest", F.explode("parts").alias("p"))
        .select("id", "digest", "p.*")
        .distinct()
        .withColumn("role", F.element_at(F.lit([ROLES[k] for k in ORDER]), F.col("rank") + 1))
    )
    first, last = F.floor(F.col("start") / scope), F.floor(F.col("end") / scope)
    near = rows.select(
        F.col("id").alias("near_id"),
        F.col("digest").alias("near_digest"),
        F.explode(F.sequence(first - 1, last + 1)).alias("near_cell"),
        F.col("start").alias("near_start"),
        F.col("end").alias("near_end"),
        F.col("role").alias("near_role"),
    )
    beside = (
        F.col("id").eqNullSafe(F.col("near_id"))
        & (F.col("digest") == F.col("near_digest"))
        & (F.col("cell") == F.col("near_cell"))
        & (F.greatest("start", "near_start") - F.least("end", "near_end") <= scope)
        & (F.col("role") != F.col("near_role"))
    )
    has = {r: F.bool_or(F.col("near_role") == r) for r in ("identifier", "secret")}
    complete = (
        F.when(F.col("role") == "identifier", F.col("secret"))
        .when(F.col("role") == "secret", F.col("identifier"))
        .otherwise(F.col("identifier") & F.col("secret"))
    )
    return (
        rows.where(F.col("rank") >= weak_rank)
        .withColumn("cell", F.explode(F.sequence(first, last)))
        .join(near, beside)
        .groupBy("id", "digest", "start", "rank", "end", "role")
        .agg(*[v.alias(k) for k, v in has.items()])
        .where(complete)
        .groupBy("id", "digest")
        .agg(F.collect_list(F.struct("start", "rank", "end")).alias("weak"))
        .select(F.col("id").alias("weak_id"), F.col("digest").alias("weak_digest"), "weak")
    )


def scan_secrets(docs: DataFrame, scope: int = 300) -> DataFrame:
    """Secrets in every row of ``docs(doc_id, text, ...)``.

    Returns ``row`` (the whole input row), ``strong`` and ``spans`` (strong and linked weak
    ones), both arrays of (start, rank, end) in order; rank is the kind's place in ``ORDER``.
    An identifier or a mixed string is linked when the other lies within ``scope`` code
    points, a service address when both do.  NULL and empty texts have no spans; repeated
    rows get the same ones.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").alias("id"),
        F.xxhash64(text).alias("digest"),
        text.alias("text"),
    ).withColumn("strong", F.array_sort(F.concat(*[find_spans(F.col("text"), k) for k in STRONG])))
    same = F.col("id").eqNullSafe(F.col("weak_id")) & (F.col("digest") == F.col("weak_digest"))
    weak = F.coalesce("weak", F.array().cast(SPAN))
    return rows.drop("text").join(_linked(rows, scope), same, "left").select(
        "row", "strong", F.array_sort(F.concat("strong", weak)).alias("spans")
    )


def describe_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kinds = F.lit(ORDER)
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["rank"] + 1), s["start"], s["end"])), ","
    )


def redact_secrets(docs: DataFrame, scope: int = 300, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mask``; ``n_chars``, where present, follows the new text."""
    text, spans = F.col("row.text"), F.col("spans")

    def step(acc: Column, s: Column) -> Column:
        clean = F.when(s["start"] >= acc.at, F.concat(F.substring(text, acc.at + 1, s["start"] - acc.at), F.lit(mask)))
        return F.struct(
            F.greatest(acc.at, s["end"]).alias("at"),
            F.when(clean.isNotNull(), F.concat(acc.out, F.array(clean))).otherwise(acc.out).alias("out"),
        )

    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    rest = F.char_length(text) + 1
    masked = F.aggregate(
        spans, zero, step, lambda acc: F.concat(F.array_join(acc.out, ""), F.substring(text, acc.at + 1, rest))
    )
    out = scan_secrets(docs, scope).withColumn("clean", F.when(F.size(spans) > 0, masked).otherwise(text))
    new = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        length = F.char_length("clean").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(F.size(spans) > 0, length).otherwise(F.col("row.n_chars"))
    return out.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per strong kind, a digest of the strong spans, and all spans."""
    found = scan_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("strong", lambda s: s["rank"] == ORDER.index(kind))).cast("long")
    return found.select(
        "row.doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in STRONG],
        F.sha2(describe_spans(F.col("strong")), 256).alias("base_sha256"),
        describe_spans(F.col("spans")).alias("spans"),
    )
