"""Quality rules per document, and verdicts on hosts that often break them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlab.llm.text import computed_once, words
from txlab.sources import fresh_dir, table

SYMBOLS = "#*$%&|<>"
#: Each rule's name and when it fails. The first two reject a document by themselves.
HARD_RULES = ("too_short", "repeats_itself")
SOFT_RULES = ("many_symbols", "repeated_lines", "odd_word_length")


def with_measures(docs: DataFrame) -> DataFrame:
    """Add the struct ``m`` of text measures to rows that have a ``text``.

    n_words; word_chars (code points in words); n_symbols; n_lines and n_dup_lines
    (lines with a word; those equal to an earlier one); n_repeat_words (words inside a
    three-word window that occurs at least twice).  A NULL or empty text has zeros.
    Windows are compared by 64-bit hash.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumn("_words", words(text)).withColumn("_lines", lines)
    out = out.withColumn(
        "_windows",
        F.when(
            F.size("_words") > 3,
            F.transform(
                F.sequence(F.lit(1), F.size("_words") - 2),
                lambda i: F.xxhash64(F.get("_words", i - 1), F.get("_words", i), F.get("_words", i + 1)),
            ),
        ),
    )
    # Most texts repeat no window; only the others are sorted to find which words repeat.
    out = out.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
        ),
    )
    repeated = F.filter(
        "_sorted",
        lambda x, i: (x.h == F.get("_sorted", i + 1).h) | ((i > 0) & (x.h == F.get("_sorted", F.greatest(i - 1, F.lit(0))).h)),
    )
    out = out.withColumn("_at", F.sort_array(F.transform(repeated, lambda x: x["at"])))
    covered = F.transform("_at", lambda at, i: F.least(F.coalesce(F.get("_at", i + 1) - at, F.lit(3)), F.lit(3)))
    measures = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"),
    )
    return computed_once(out.withColumn("m", measures).drop("_words", "_lines", "_windows", "_sorted", "_at"))


def rule_failures(m: Column, min_words: int = 50, max_repeat_pct: int = 50) -> dict[str, Column]:
    """Which rule fails, by name, for a struct of measures."""
    return {
        "too_short": m.n_words < min_words,
        "repeats_itself": m.n_repeat_words * 100 > m.n_words * max_repeat_pct,
        "many_symbols": m.n_symbols * 10 > m.n_words,
        "repeated_lines": m.n_dup_lines * 10 > m.n_lines * 3,
        "odd_word_length": (m.word_chars < m.n_words * 3) | (m.word_chars > m.n_words * 12),
    }


def _judged(docs: DataFrame) -> DataFrame:
    """Rows as ``row`` with host, measures, and whether hard rules, soft rules and the one on symbols fail."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text"), F.coalesce("source", F.lit("")).alias("host"))
    fails = rule_failures(F.col("m"))
    return with_measures(rows).select(
        "row",
        "host",
        "m",
        F.greatest(*[fails[r] for r in HARD_RULES]).alias("hard"),
        F.greatest(*[fails[r] for r in SOFT_RULES]).alias("soft"),
        fails["many_symbols"].alias("symbols"),
    )


def host_verdicts(docs: DataFrame, strict_rate: float = 0.5, usual_rate: float = 0.25) -> DataFrame:
    """Per host of ``docs(text, source)``: how often its documents fail, and what follows from it.

    Returns n_docs, n_failed and n_symbols (documents that fail any rule, and the one on
    symbols), ``rate`` and ``symbol_rate``, whether the host is ``strict``, and whether texts
    full of symbols are ``usual`` there, beside mostly good documents.

    Rates are posterior means under a beta prior fitted to all hosts by moments,
    so a host with few documents is judged mostly as hosts in general.  NULL and empty
    sources are one unknown host.  The table is written once to the session's shared
    folder, as it takes a pass over all texts.
    """
    counts = _judged(docs).groupBy("host").agg(
        F.count("*").alias("n_docs"),
        F.count_if(F.col("hard") | F.col("soft")).alias("n_failed"),
        F.count_if("symbols").alias("n_symbols"),
    )
    spark = docs.sparkSession
    path = fresh_dir(spark, "hosts")
    counts.write.parquet(path)
    hosts = spark.read.schema(counts.schema).parquet(path)
    for name, failed in (("rate", "n_failed"), ("symbol_rate", "n_symbols")):
        a, b = beta_prior(hosts.select("n_docs", F.col(failed).alias("n_failed")))
        hosts = hosts.withColumn(name, (F.col(failed) + a) / (F.col("n_docs") + a + b))
    strict = F.col("rate") >= strict_rate
    return hosts.withColumn("strict", strict).withColumn("usual", ~strict & (F.col("symbol_rate") >= usual_rate))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The beta distribution whose mean and variance match the hosts' failure rates.

    Hosts weigh by their documents, and binomial noise is taken off the variance.  Between one and 10,000 imagined documents
    back the prior, also where hosts don't differ or there is only one.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    row = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        (F.sum(F.col("n_docs") * rate * rate) / F.sum("n_docs")).alias("square"),
        (F.count("*") / F.sum("n_docs")).alias("noise"),
    ).first()
    if row["mean"] is None:
        return 1.0, 1.0
    mean = min(max(row["mean"], 1e-6), 1 - 1e-6)
    between = row["square"] - mean**2 - mean * (1 - mean) * row["noise"]
    weight = min(max(mean * (1 - mean) / between - 1, 1.0), 1e4) if between > 0 else 1e4
    return mean * weight, (1 - mean) * weight


def quality_verdicts(docs: DataFrame, strict_rate: float = 0.5) -> DataFrame:
    """Judge every row of ``docs(text, source, ...)`` by its own failures and its host's record.

    A hard failure rejects a document anywhere, and so do many symbols, except on a host
    where such texts are usual.  Other soft failures reject it only on a strict host; a
    document that breaks no rule stays wherever it comes from.  Returns
    ``row`` (the whole input row), ``m`` (measures), ``hard``, ``soft``, ``host_rate``
    and ``kept``.  A NULL or empty text is too short.  Repeated rows are judged alike.
    """
    hosts = host_verdicts(docs, strict_rate).select("host", F.col("rate").alias("host_rate"), "strict", "usual")
    rejected = F.col("hard") | (F.col("symbols") & ~F.col("usual")) | (F.col("soft") & F.col("strict"))
    return _judged(docs).join(hosts, "host").select("row", "m", "hard", "soft", "host_rate", (~rejected).alias("kept"))


def drop_low_quality(docs: DataFrame, strict_rate: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns unchanged."""
    return quality_verdicts(docs, strict_rate).where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and quality verdict of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    return quality_verdicts(docs).select(
        "row.doc_id",
        "m.n_words",
        "m.word_chars",
        "m.n_symbols",
        "m.n_dup_lines",
        "m.n_repeat_words",
        F.col("hard").alias("base_failed"),
        "kept",
        F.col("soft").alias("soft_failed"),
        "host_rate",
    )
