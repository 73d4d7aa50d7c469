"""Identify languages with one Bloom filter that answers for all of them at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from txlab.llm.text import fold
from txlab.sources import table

UNKNOWN = "und"
PART = 1 << 20  # characters handled at once in very long texts
_SEEDS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)


class Grams:
    """Letter trigrams of words, each word having a blank before and after it, as exact numbers."""

    def __init__(self):
        self.letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)

    def __call__(self, text: str | None) -> Iterator[np.ndarray]:
        """In parts, so that a long text needs little memory."""
        text = f" {(text or '').lower()} "
        for at in range(0, len(text) - 2, PART):
            codes = np.frombuffer(text[at : at + PART + 2].encode("utf-32-le"), np.uint32).astype(np.uint64)
            codes[~self.letter[codes]] = 0
            a, b, c = codes[:-2], codes[1:-1], codes[2:]
            yield ((a << np.uint64(42)) | (b << np.uint64(21)) | c)[b > 0]


def mask_words(languages: list[str]) -> int:
    """How many 64-bit words have room for a bit of each language."""
    return max(1, -(-len(languages) // 64))


@dataclass
class LanguageFilter:
    """Slots holding one bit per language; a language has a gram if its bit is set in all the gram's slots.

    A slot is a row of as many 64-bit words as the languages need.
    """

    languages: list[str]  # the most frequent first
    slots: np.ndarray

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, masks: np.ndarray) -> LanguageFilter:
        """Add each gram for the languages in its row of ``masks``; about one slot in five or fewer gets used."""
        size = 1 << max(10, int(16 * max(1, len(grams))).bit_length())
        made = cls(languages, np.zeros((size, mask_words(languages)), np.uint64))
        for place in made.places(grams):
            np.bitwise_or.at(made.slots, place, masks)
        return made

    def places(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        shift = np.uint64(64 - (len(self.slots).bit_length() - 1))
        for seed in _SEEDS:
            yield ((grams ^ (grams >> np.uint64(23))) * seed) >> shift

    def languages_of(self, grams: np.ndarray) -> np.ndarray:
        """A mask per gram of all languages that (probably) have it."""
        found = np.full((len(grams), self.slots.shape[1]), np.iinfo(np.uint64).max, np.uint64)
        for place in self.places(grams):
            found &= self.slots[place]
        return found

    def bits(self, masks: np.ndarray) -> np.ndarray:
        """How many of the masks have each language's bit."""
        places = [(i // 64, np.uint64(1 << i % 64)) for i in range(len(self.languages))]
        return np.array([np.count_nonzero(masks[:, word] & bit) for word, bit in places], float)

    def false_positives(self) -> np.ndarray:
        """The share of foreign grams that each language seems to have."""
        return (self.bits(self.slots) / len(self.slots)) ** len(_SEEDS)


def gram_counts(texts: DataFrame) -> DataFrame:
    """How often each language of ``texts(text, lang)`` has each gram: lang, gram, n."""
    schema = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams_of, held, size = Grams(), {}, 0

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                gram, n = np.unique(np.concatenate(parts), return_counts=True)
                columns = [pa.array([lang] * len(gram), pa.string()), pa.array(gram.view(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                for part in grams_of(text.as_py()):
                    held.setdefault(lang, []).append(part)
                    size += len(part)
                if size > 4 * PART:
                    yield from counted()
                    held, size = {}, 0
        yield from counted()

    counts = texts.select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn_languages(texts: DataFrame, least_share: float = 1e-4, of_top: float = 0.2) -> LanguageFilter:
    """A filter of the grams typical of each language, from all rows of ``texts(text, lang)``.

    A language has a gram that makes up at least ``least_share`` of its grams, and at
    least ``of_top`` of the largest share that any language has; so foreign passages
    don't blur it.  That is at most 1 / ``least_share`` grams per language, whatever the
    corpus.
    """
    counts = gram_counts(texts.where("text is not null and lang is not null"))
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals, key=lambda lang: (-totals[lang], lang))
    if not languages:
        return LanguageFilter.build([], np.empty(0, np.uint64), np.empty((0, 1), np.uint64))
    spark = texts.sparkSession
    facts = spark.createDataFrame([(x, i, totals[x]) for i, x in enumerate(languages)], "lang string, bit int, total long")
    share = counts.join(F.broadcast(facts), "lang").withColumn("share", F.col("n") / F.col("total"))
    one = F.lit(1).cast("long")
    place = lambda word, x: F.when(F.floor(x.bit / 64) == word, F.call_function("shiftleft", one, x.bit % 64)).otherwise(F.lit(0).cast("long"))
    mask = lambda word: F.aggregate("has", F.lit(0).cast("long"), lambda m, x: m.bitwiseOR(place(word, x))).alias(f"mask{word}")
    words = range(mask_words(languages))
    typical = (
        share.where(F.col("share") >= least_share)
        .groupBy("gram")
        .agg(F.collect_list(F.struct("share", "bit")).alias("has"), F.max("share").alias("top"))
        .select("gram", F.filter("has", lambda x: x.share >= of_top * F.col("top")).alias("has"))
        .select("gram", *[mask(word) for word in words])
        .toArrow()
    )
    masks = np.stack([typical[f"mask{word}"].to_numpy() for word in words], axis=1)
    return LanguageFilter.build(languages, typical["gram"].to_numpy().view(np.uint64), masks.view(np.uint64))


def identify_languages(docs: DataFrame, known: LanguageFilter) -> DataFrame:
    """The language of every row of ``docs(doc_id, text, ...)``: doc_id, lang_pred, score.

    Counts per language how many of a text's grams it has, less the false positives to be
    expected, and takes the highest count; of equal ones the more frequent language's.
    score is its part of the sum.  A NULL text or one without letters is ``und`` with
    score 0.  Repeated rows get the same answer.
    """
    schema = StructType(
        [
            StructField("doc_id", docs.schema["doc_id"].dataType),
            StructField("lang_pred", StringType()),
            StructField("score", DoubleType()),
        ]
    )

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams_of, wrong = Grams(), known.false_positives()
        for batch in batches:
            langs, scores = [], []
            for text in batch.column("text"):
                total, counts = 0, np.zeros(len(known.languages))
                for grams in grams_of(text.as_py()):
                    total += len(grams)
                    counts += known.bits(known.languages_of(grams))
                if not total or not len(counts):
                    langs.append(UNKNOWN), scores.append(0.0)
                    continue
                counts = np.maximum((counts - total * wrong) / (1 - wrong), 0)
                best = int(counts.argmax())
                langs.append(known.languages[best]), scores.append(float(counts[best] / max(counts.sum(), 1)))
            columns = [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(identify, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out quarter."""
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    known = learn_languages(docs.where(~held_out))
    return identify_languages(docs, known).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
