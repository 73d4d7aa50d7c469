"""Toxic documents and the sentences that make them so, learned from document labels alone."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from txlab.llm.shingles import WordHashes, shingle_set
from txlab.llm.text import fold
from txlab.sources import fresh_dir, table

SENTENCE = re.compile(r"[^.!?\n]+")
PUNCTUATION = b"\"'`(),;:#*$%&|<>[]{}-_"
FEATURES = 1 << 20


def sentence_words(sentence: str) -> set[bytes]:
    """The distinct words of a sentence, A-Z lower-cased and without ASCII punctuation."""
    return set(sentence.encode().lower().translate(None, PUNCTUATION).split())


@dataclass
class SentenceModel:
    """A sentence is offensive with probability sigmoid(bias + the weights of its words' features)."""

    bias: float
    weights: dict[int, float]


def features(word: bytes) -> list[int]:
    """A word's hashed features: itself and how it begins, as insults come in many forms."""
    parts = [word + b" ", *(word[:k] for k in range(4, min(len(word), 8) + 1))]
    return [xxhash.xxh32_intdigest(part) % FEATURES for part in parts]


def labelled_bags(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` labelled documents as bags of sentences.

    Returns label, n_sentences, id (a hash of doc_id), words (hashed features) and sentence
    (the number of the sentence that each stands in).  The choice is by id.  Of near copies
    with the same label mostly one is returned, that of the least id, lest one label count
    many times.
    """
    chosen = (
        labels.where("label is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(most)
    )
    names = ["label", "id", "key", "n_sentences", "words", "sentence"]

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for label, id_, text in zip(batch.column("label").to_pylist(), batch.column("id").to_pylist(), batch.column("text")):
                shingles, digest = shingle_set(text.as_py(), hashes)
                sentences = SENTENCE.findall(text.as_py() or "")
                found = [(f, k) for k, s in enumerate(sentences) for w in sentence_words(s) for f in features(w)]
                lists = [pa.array([[x[i] for x in found]], pa.list_(pa.int32())) for i in (0, 1)]
                row = [pa.array([label], pa.int32()), pa.array([id_]), pa.array([shingles[:1].tobytes() or digest], pa.binary())]
                yield pa.RecordBatch.from_arrays([*row, pa.array([len(sentences)], pa.int32()), *lists], names=names)

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", F.xxhash64("doc_id").alias("id"), "text")
    found = texts.mapInArrow(bags, "label int, id long, key binary, n_sentences int, words array<int>, sentence array<int>")
    first = F.min_by(F.struct("n_sentences", "id", "words", "sentence"), "id").alias("first")
    return found.groupBy("key", "label").agg(first).select("label", "first.*")


def telling_features(bags: DataFrame, least_docs: int = 10, deviations: float = 4.0) -> np.ndarray:
    """Features that toxic documents have at least twice as often as documents in general, beyond chance."""
    rate = bags.agg(F.avg("label")).first()[0] or 0.0
    n, toxic = F.count("*"), F.sum("label")
    beyond = toxic - n * rate > deviations * F.sqrt(n * rate * (1 - rate))
    counts = bags.select("label", F.explode(F.array_distinct("words")).alias("word")).groupBy("word")
    rows = counts.agg(((n >= least_docs) & beyond & (toxic >= 2 * n * rate)).alias("telling")).where("telling")
    return np.sort(rows.select("word").toArrow()["word"].to_numpy())  # at most FEATURES numbers


def fit_sentences(bags: DataFrame, steps: int = 200, l1: float = 3e-4) -> SentenceModel:
    """Fit sentence probabilities so that their noisy-or matches the labels of ``labelled_bags``.

    A document is toxic unless each of its sentences is harmless: p = 1 - prod(1 - p_s).
    Only telling features get a weight, so little of the bags reaches the driver.
    """
    path = fresh_dir(bags.sparkSession, "bags")
    bags.write.parquet(path)
    bags = bags.sparkSession.read.schema(bags.schema).parquet(path)
    known, names = telling_features(bags), bags.columns

    def telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, places = [], []
            for word, place in zip(batch.column("words"), batch.column("sentence")):
                kept = np.isin(word.values.to_numpy(), known)
                words.append(word.values.to_numpy()[kept]), places.append(place.values.to_numpy()[kept])
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (words, places)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *lists], names=names)

    # In the same order however the documents are partitioned, so that sums round alike.
    rows = bags.mapInArrow(telling, bags.schema).toArrow().sort_by("id").combine_chunks()
    label = rows["label"].to_numpy()
    if not label.any() or label.all():  # nothing to tell apart
        return SentenceModel(20.0 if len(label) and label.all() else -20.0, {})
    sentences = rows["n_sentences"].to_numpy().astype(np.int64)
    doc = np.repeat(np.arange(len(label)), sentences)
    lists = rows["words"].combine_chunks()
    word = np.searchsorted(known, lists.flatten().to_numpy())
    first = np.repeat(np.cumsum(sentences) - sentences, lists.value_lengths().to_numpy())
    sentence = first + rows["sentence"].combine_chunks().flatten().to_numpy()

    theta = np.zeros(len(known) + 1)
    theta[-1] = -6.0  # at first even a long document is probably harmless
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):  # Adam with soft thresholding
        z = theta[-1] + np.bincount(sentence, theta[word], minlength=len(doc))
        p = 1 / (1 + np.exp(-z))
        harmless = np.exp(np.bincount(doc, -np.logaddexp(0, z), minlength=len(label)))
        pull = np.where(label == 1, -harmless / np.maximum(1 - harmless, 1e-9), 1.0)[doc] * p / len(label)
        slope = np.append(np.bincount(word, pull[sentence], minlength=len(known)), pull.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        rate = 0.1 / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        theta = theta - rate * mean / (1 - 0.9**step)
        theta[:-1] = np.sign(theta[:-1]) * np.maximum(np.abs(theta[:-1]) - l1 * rate[:-1], 0)
    return SentenceModel(float(theta[-1]), {int(known[i]): float(theta[i]) for i in np.flatnonzero(theta[:-1])})


class WordWeights(dict):
    """A model's weight of each word, remembered for words met often."""

    def __init__(self, model: SentenceModel, most: int = 1_000_000):
        self.model, self.most = model, most

    def __missing__(self, word: bytes) -> float:
        if len(self) >= self.most:
            self.clear()
        self[word] = weight = sum(self.model.weights.get(f, 0.0) for f in features(word))
        return weight


def score_toxicity(docs: DataFrame, model: SentenceModel, least: float = 0.5) -> DataFrame:
    """Score every row of ``docs(doc_id, text, ...)`` from 0 to 1 and locate what offends.

    Returns doc_id, score and offending: (start, end, score) of each sentence that scores
    at least ``least``, in code points, end exclusive.  A NULL text or one without
    sentences scores 0.  Repeated rows score alike.
    """
    span = StructType([StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("score", DoubleType())])
    schema = StructType(
        [
            StructField("doc_id", docs.schema["doc_id"].dataType),
            StructField("score", DoubleType()),
            StructField("offending", ArrayType(span)),
        ]
    )
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = WordWeights(model)
        for batch in batches:
            scores, offending = [], []
            for text in batch.column("text"):
                found = list(SENTENCE.finditer(text.as_py() or ""))
                z = model.bias + np.array([sum(map(weight.__getitem__, sentence_words(s[0]))) for s in found])
                scores.append(float(-np.expm1(-np.logaddexp(0, z).sum())))
                p = 1 / (1 + np.exp(-z))
                offending.append([(*found[i].span(), float(p[i])) for i in np.flatnonzero(p >= least)])
            columns = [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(offending, spans)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, folder: str, most_labelled: int = 10_000) -> DataFrame:
    """Toxicity of every document, learned from at most ``most_labelled`` labels outside the held-out fifth."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    taught = labels.where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    model = fit_sentences(labelled_bags(docs, taught, most_labelled))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending"
    )
