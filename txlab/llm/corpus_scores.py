"""Katz scores of a whole corpus under a trigram model of some of its own texts.

A stored model has a row for every gram, and each text's grams have to be looked up there.
Here the texts themselves are dealt out, three words in a row by the middle one.  Where all
that surrounds a word meets, the counts of its grams, the weights of its contexts and the
estimate of every gram follow at once, and only sums for each text go on.

Words so frequent that their surroundings would fill more than a task's share are dealt
with the word that follows first, to count both, and then with the word before.  Words that
aren't common are also dealt by themselves, as only there their own count is known.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import replace
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlab.llm.lexicon import END, START, TRUSTED, Lexicon, count_words, trusted_parts
from txlab.llm.text import lower_words
from txlab.sources import fresh_dir

LOW = (1 << 32) - 1
HELD = 1 << 19  # tokens of texts that a task deals out at once
WORDS = 1 << 16  # tokens that a task holds as words, unless they are of one text
SHARE = 1 << 21  # learnt tokens for each task that grams are dealt to
PIECE = 1 << 18  # tokens whose grams a task counts at once, unless they surround one word
SUMS = ["n_tokens", "n_known", "base_score", "score"]

Block = tuple[int, tuple[str, bytes]]  # the task it goes to, what it has, its rows


def task_of(parts: int, *words: np.ndarray) -> np.ndarray:
    """The task that words are dealt to."""
    mixed = np.zeros(len(words[0]), np.uint64)
    for word in words:
        mixed = (mixed ^ word.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return (mixed % np.uint64(parts)).astype(np.uint16)


def deal(kind: str, to: np.ndarray, **columns: np.ndarray | pa.Array) -> Iterator[Block]:
    """Rows as one compressed block for each task."""
    order = np.argsort(to, kind="stable")
    rows, to = pa.table(columns).take(pa.array(order)), to[order]
    encodings = {"row": "DELTA_BINARY_PACKED", "doc_id": "PLAIN", "learn": "PLAIN"}
    encodings = {c: encodings.get(c, "BYTE_STREAM_SPLIT") for c in columns}
    ends = [*(np.flatnonzero(np.diff(to)) + 1).tolist(), len(to)]
    for start, end in zip([0, *ends], ends):
        if start < end:
            block, sink = rows.slice(start, end - start), pa.BufferOutputStream()
            pq.write_table(
                block, sink, compression="zstd", use_dictionary=False, column_encoding=encodings, write_statistics=False
            )
            yield int(to[start]), (kind, sink.getvalue().to_pybytes())


def read_block(data: bytes) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(data)).read(use_threads=False)


def gather(blocks: Iterable[tuple[str, bytes]]) -> dict[str, pa.Table]:
    """The rows of a task's blocks, by kind."""
    found = defaultdict(list)
    for kind, data in blocks:
        found[kind].append(read_block(data))
    return {kind: pa.concat_tables(tables) for kind, tables in found.items()}


def arrays(rows: pa.Table, *names: str) -> list[np.ndarray]:
    return [rows[name].to_numpy() for name in names]


def by_row(row: np.ndarray, **columns: np.ndarray) -> dict[str, np.ndarray]:
    """Sums for each text."""
    code, rows = pd.factorize(row)
    return {"row": rows} | {c: np.bincount(code, x, len(rows)) for c, x in columns.items()}


def kept(n: np.ndarray, trusted: list[float]) -> np.ndarray:
    """What is left of counts after the discount."""
    return n * np.append(trusted, 1.0)[np.minimum(n, TRUSTED + 1).astype(np.int64)]


def counts_of_counts(n: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(n, TRUSTED + 2).astype(np.int64), minlength=TRUSTED + 3)[: TRUSTED + 2]


def backing_off(n: np.ndarray, left: np.ndarray, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each context's total and log10 weight, from the counts after it, what is left of them and
    what the shorter context gives to the same words.

    Where no count is discounted, one more is imagined, to leave something for other words.
    """
    total = np.where(left < n, n, n + 1)
    return total, np.where(n > 0, np.log10((1 - left / total) / np.maximum(1 - covered, 1e-12)), 0.0)


class Grams:
    """Three-word grams around the words of one task, each with a number, as are their parts."""

    def __init__(self, rows: pa.Table):
        self.rows = rows
        self.row, u, v, w, self.learn = arrays(rows, "row", "u", "v", "w", "learn")
        first, _ = pd.factorize(u)
        middle, self.v = pd.factorize(v)
        last, self.w = pd.factorize(w)
        self.pair, pairs = pd.factorize(middle << 32 | last)
        self.pair_v, self.pair_w = pairs >> 32, self.w[pairs & LOW]
        context, contexts = pd.factorize(middle << 32 | first)
        self.contexts = len(contexts)
        self.gram, grams = pd.factorize(self.pair << 32 | first)
        self.gram_pair = grams >> 32
        self.gram_context = np.zeros(len(grams), np.int64)
        self.gram_context[self.gram] = context
        self.n = np.bincount(self.gram, self.learn, len(grams))

    def pair_counts(self) -> np.ndarray:
        return np.bincount(self.pair, self.learn, len(self.pair_v))

    @classmethod
    def in_pieces(cls, rows: pa.Table, *by: str) -> Iterator[Grams]:
        """The grams of a task in turns, those that share the words ``by`` together."""
        to = task_of(1 + len(rows) // PIECE, np.ones(len(rows), np.int64), *arrays(rows, *by))
        order = np.argsort(to, kind="stable")
        for piece in np.split(order, np.flatnonzero(np.diff(to[order])) + 1):
            yield cls(rows.take(pa.array(piece)))


class CorpusModel:
    """What all tasks know: common words and their estimates, and which words are frequent."""

    def __init__(self, lexicon: Lexicon, word_counts: dict[int, int], parts: int):
        self.lexicon, self.parts = lexicon, parts
        self.trusted = trusted_parts(word_counts)
        self.scale = lexicon.tokens + 0.5 * (lexicon.distinct + 1)
        self.p = kept(lexicon.counts, self.trusted) / (lexicon.tokens + 1)
        lost = sum(n * (1 - self.trusted[n]) * word_counts.get(n, 0) for n in range(1, TRUSTED + 1))
        self.unseen = max(1 - (lexicon.tokens - lost) / (lexicon.tokens + 1), 1 / (lexicon.tokens + 1))
        # A text's start comes before as many words as its end comes after.
        end = lexicon.words.get(END, START)
        before = lexicon.counts.copy()
        before[START] = before[end]
        self.frequent = np.flatnonzero(before * parts > lexicon.tokens)

    def frequent_at(self, word: np.ndarray) -> np.ndarray:
        """The place of each word among the frequent ones; -1 for others."""
        if not len(self.frequent):
            return np.full(len(word), -1)
        at = np.minimum(np.searchsorted(self.frequent, word), len(self.frequent) - 1)
        return np.where(self.frequent[at] == word, at, -1)

    def common_p(self, word: np.ndarray) -> np.ndarray:
        """Estimates of common words alone, 0 for others."""
        return np.where(word > START, self.p[np.maximum(word, START)], 0.0)

    def deal_texts(self, texts: Iterator[tuple]) -> Iterator[Block]:
        """Blocks of ``(row, doc_id, learn, text)``: texts with their sums so far, and their grams.

        Words become numbers every few texts, which take a fraction of their memory.
        """
        held, numbers, words, sizes, size = [], [], [], [], 0
        for *about, text in texts:
            before = len(words)
            words += lower_words(text)
            words.append(END)
            held.append(about)
            sizes.append(len(words) - before)
            if len(words) > WORDS:
                numbers.append(self.numbers(words))
                size += len(words)
                words = []
            if size > HELD:
                yield from self.dealt(held, np.concatenate(numbers), np.array(sizes))
                held, numbers, sizes, size = [], [], [], 0
        if held:
            yield from self.dealt(held, np.concatenate([*numbers, self.numbers(words)]), np.array(sizes))

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Common words by rank and all others by a hash, below 0."""
        out = np.fromiter(map(self.lexicon.words.get, words, repeat(-1)), np.int64, len(words))
        scarce = np.flatnonzero(out < 0)
        hashes = pd.util.hash_array(np.array([words[i] for i in scarce.tolist()], object), categorize=False)
        out[scarce] = -1 - (hashes >> np.uint64(1)).astype(np.int64)
        return out

    def dealt(self, texts: list[list], w: np.ndarray, sizes: np.ndarray) -> Iterator[Block]:
        rows, doc_ids, learn = zip(*texts)
        rows = np.array(rows)
        starts = np.cumsum(sizes) - sizes
        common = w > START
        base = np.where(common, np.log10((self.lexicon.counts[np.maximum(w, START)] + 0.5) / self.scale), 0.0)
        n_known, base = np.add.reduceat(common.astype(np.int64), starts), np.add.reduceat(base, starts)
        text = {"row": rows, "doc_id": pa.array(doc_ids), "n_tokens": sizes, "n_known": n_known, "base_score": base}
        yield from deal("text", task_of(self.parts, rows), **text)

        v = np.roll(w, 1)
        v[starts] = START
        u = np.roll(v, 1)
        u[starts] = START
        often = self.frequent_at(v) >= 0
        columns = {"row": np.repeat(rows, sizes), "v": v, "w": w, "learn": np.repeat(np.array(learn), sizes), "u": u}
        for kind, chosen, by in (("around", ~often, "v"), ("frequent", often, "vw"), ("scarce", ~common, "w")):
            to = task_of(self.parts, *[columns[word][chosen] for word in by])
            yield from deal(kind, to, **{c: x[chosen] for c, x in columns.items() if (kind, c) != ("scarce", "u")})

    def pieces(self, found: dict[str, pa.Table], **kinds: list[str]) -> Iterator[Grams]:
        for kind, by in kinds.items():
            if kind in found:
                yield from Grams.in_pieces(found[kind], *by)

    def counted(self, blocks: Iterator[tuple[str, bytes]]) -> Iterator[Block]:
        """Counts that other tasks need: of counts, of frequent words' pairs and of scarce words."""
        found = gather(block for block in blocks if block[0] != "text")
        pairs, grams = np.zeros(TRUSTED + 2, np.int64), np.zeros(TRUSTED + 2, np.int64)
        # For each frequent word: pairs by count, all counts, what single words give to those that follow.
        frequent = np.zeros((len(self.frequent), TRUSTED + 4))
        for g in self.pieces(found, around=["v"], frequent=["v", "w"]):
            n = g.pair_counts()
            pairs += counts_of_counts(n)
            grams += counts_of_counts(g.n)
            at = self.frequent_at(g.v)[g.pair_v]
            if at[0] >= 0:
                np.add.at(frequent, (at, np.minimum(n, TRUSTED + 1).astype(np.int64)), 1)
                np.add.at(frequent, (at, TRUSTED + 2), n)
                np.add.at(frequent, (at, TRUSTED + 3), np.where(n > 0, self.common_p(g.pair_w), 0.0))
                columns = {c: g.rows[c] for c in g.rows.column_names} | {"n": n[g.pair].astype(np.int64)}
                yield from deal("counted", task_of(self.parts, *arrays(g.rows, "v", "u")), **columns)
        if "scarce" in found:
            row, v, w, learn = arrays(found["scarce"], "row", "v", "w", "learn")
            word, words = pd.factorize(w)
            before, befores = pd.factorize(v)
            pair, in_pair = pd.factorize(word << 32 | before)
            n = np.bincount(word, learn, len(words))
            p = np.where(n > 0, kept(n, self.trusted) / (self.lexicon.tokens + 1), self.unseen)
            seen = np.bincount(pair, learn, len(in_pair)) > 0
            score = np.where(seen[pair], 0.0, np.log10(p)[word])
            base = np.log10((n + 0.5) / self.scale)[word]
            sums = by_row(row, n_known=n[word] > 0, base_score=base, score=score)
            yield from deal("sums", task_of(self.parts, sums["row"]), **sums)
            covered = np.bincount(in_pair & LOW, np.where(seen, p[in_pair >> 32], 0.0), len(befores))
            at = self.frequent_at(befores)
            np.add.at(frequent, (at[at >= 0], TRUSTED + 3), covered[at >= 0])
            rest = (at < 0) & (covered > 0)
            yield from deal("covered", task_of(self.parts, befores[rest]), v=befores[rest], covered=covered[rest])
        yield 0, ("counts", pickle.dumps((pairs, grams, frequent)))

    def learn_counts(self, pairs: np.ndarray, grams: np.ndarray, frequent: np.ndarray) -> None:
        """Take in the sums of what all tasks counted."""
        self.trusted_pairs, self.trusted_grams = (trusted_parts(dict(enumerate(n.tolist()))) for n in (pairs, grams))
        n, covered = frequent[:, TRUSTED + 2], frequent[:, TRUSTED + 3]
        times = np.arange(TRUSTED + 1)
        lost = frequent[:, : TRUSTED + 1] @ (times * (1 - np.array(self.trusted_pairs)))
        self.frequent_total, self.frequent_backoff = backing_off(n, n - lost, covered)

    def scored(self, blocks: Iterator[tuple[str, bytes]]) -> Iterator[Block]:
        """Each text's sum over the grams of this task, as log10 probabilities."""
        found = gather(block for block in blocks if block[0] in ("around", "counted", "covered"))
        rows, scores = [], []
        for g in self.pieces(found, around=["v"], counted=["v", "u"]):
            at = self.frequent_at(g.v)
            if at[0] >= 0:
                n = np.zeros(len(g.pair_v))
                n[g.pair] = g.rows["n"].to_numpy()
                total, backoff = self.frequent_total[at], self.frequent_backoff[at]
            else:
                n = g.pair_counts()
                covered = np.bincount(g.pair_v, np.where(n > 0, self.common_p(g.pair_w), 0.0), len(g.v))
                if "covered" in found:
                    v, more = arrays(found["covered"], "v", "covered")
                    at = pd.Index(g.v).get_indexer(v)
                    covered += np.bincount(at[at >= 0], more[at >= 0], len(g.v))
                sums = [np.bincount(g.pair_v, x, len(g.v)) for x in (n, kept(n, self.trusted_pairs))]
                total, backoff = backing_off(*sums, covered)
            p = kept(n, self.trusted_pairs) / total[g.pair_v]
            alone = self.common_p(g.pair_w)  # scarce words are counted in already
            shorter = np.log10(np.where(n > 0, p, np.where(alone > 0, alone, 1.0))) + np.where(n > 0, 0.0, backoff[g.pair_v])
            left = kept(g.n, self.trusted_grams)
            after = (g.n, left, np.where(g.n > 0, p[g.gram_pair], 0.0))
            total, backoff = backing_off(*[np.bincount(g.gram_context, x, g.contexts) for x in after])
            own = np.log10(np.where(g.n > 0, left / total[g.gram_context], 1.0))
            score = np.where(g.n > 0, own, backoff[g.gram_context] + shorter[g.gram_pair])
            sums = by_row(g.row, score=score[g.gram])
            rows.append(sums["row"]), scores.append(sums["score"])
        if rows:
            sums = by_row(np.concatenate(rows), score=np.concatenate(scores))
            yield from deal("sums", task_of(self.parts, sums["row"]), **sums)


def text_sums(blocks: Iterator[tuple[str, bytes]]) -> Iterator[tuple]:
    """doc_id and all sums of each text."""
    texts, sums = [], []
    for kind, data in blocks:
        if kind in ("text", "sums"):
            rows = read_block(data)
            sums.append([rows[c].to_numpy() if c in rows.column_names else np.zeros(len(rows)) for c in ("row", *SUMS)])
            if kind == "text":
                texts.append(rows.select(["row", "doc_id"]))
    if texts:
        text = pa.concat_tables(texts, promote_options="default")  # some may have no doc_id but NULL
        row, *columns = map(np.concatenate, zip(*sums))
        total = by_row(row, **dict(zip(SUMS, columns)))
        at = pd.Index(total["row"]).get_indexer(text["row"].to_numpy())
        n_tokens, n_known, base, score = (total[c][at] for c in SUMS)
        whole = [x.round().astype(np.int64).tolist() for x in (n_tokens, n_known)]
        yield from zip(text["doc_id"].to_pylist(), *whole, base.tolist(), score.tolist())


def score_corpus(docs: DataFrame) -> tuple[DataFrame, Lexicon]:
    """log10 probabilities of all texts of ``docs(doc_id, text, learn)`` under a model of those to learn from.

    Returns the rows that ``score_texts`` gives for a stored trigram model of the same texts,
    and the words learnt.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "corpus-words")
    count_words(docs.where("learn")).write.parquet(path)
    words = spark.read.schema("word binary, n long").parquet(path)
    by_count = words.where(F.col("n") <= TRUSTED + 1).groupBy("n").count().collect()
    lexicon = Lexicon.of(words, 2e-7)
    parts = min(max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), lexicon.tokens // SHARE), 1 << 15)
    model = CorpusModel(lexicon, {r["n"]: r["count"] for r in by_count}, parts)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "learn", "text")
    dealt = rows.rdd.mapPartitions(model.deal_texts).partitionBy(parts, int)
    model.lexicon = replace(lexicon, words={})  # all words are numbers from here on

    counted = dealt.values().mapPartitions(model.counted).partitionBy(parts, int)
    counts = counted.values().filter(lambda block: block[0] == "counts").map(lambda block: pickle.loads(block[1]))
    model.learn_counts(*counts.treeReduce(lambda a, b: tuple(x + y for x, y in zip(a, b))))
    scored = together(dealt, counted).mapPartitions(model.scored).partitionBy(parts, int)

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_type}, n_tokens long, n_known long, base_score double, score double"
    sums = spark.createDataFrame(together(dealt, counted, scored).mapPartitions(text_sums), schema, verifySchema=False)
    return sums.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in SUMS]), lexicon


def together(first: RDD, *others: RDD) -> RDD:
    """Blocks dealt at different times, those for the same task in one partition."""
    for other in others:
        first = first.union(other)
    return first.values()
