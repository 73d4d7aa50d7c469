"""Pack tokenised documents into as few fixed-length training sequences as best-fit can."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from txlab.sources import fresh_dir, table

#: How byte-level vocabularies write bytes that aren't printable in Latin-1: as the characters from 256 on.
BYTE_CHARS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
STOP = re.compile(rb"(?<=[a-z0-9])([.,])(?=\s)")


class WordIds(dict):
    """Token ids of words as packed little-endian 32-bit numbers, remembered between texts.

    For byte-level BPE tokenizers that ignore case, drop white space and merge neither across it nor across
    the end of a word's letters, so that a text's ids are those of its words.  New words are
    encoded together, as a call costs more than a word.
    """

    def __init__(self, tokenizer_json: str, most: int = 500_000):
        self.tokenizer, self.most = Tokenizer.from_str(tokenizer_json), most
        self.merges = self.tokenizer.model

    def of_texts(self, texts: list[str | None]) -> list[bytes]:
        texts = [self._words((text or "").encode()) for text in texts]
        words = set().union(*texts)
        if len(self) > self.most:  # the words met first are mostly the frequent ones
            for word in list(self)[self.most // 2 :]:
                del self[word]
        new = [word for word in words if word not in self]
        for at in range(0, len(new), 10_000):
            self._learn(new[at : at + 10_000])
        ids = [b"".join(map(self.__getitem__, text)) for text in texts]
        for word in new:
            if len(word) > 64:
                del self[word]
        return ids

    @staticmethod
    def _words(text: bytes) -> list[bytes]:
        """Words that recur as often as can be: lower-cased, a full stop or comma at the end by itself."""
        if b"<|" not in text:  # else it may hold a special token, which is one in lower case only
            text = text.lower()
        return STOP.sub(rb" \1", text).split()

    def _learn(self, new: list[bytes]) -> None:
        mixed = []
        for word in new:
            text = word.decode()
            if text.isalpha() and text.islower() and is_normalized("NFC", text):
                # Nothing is left to normalise or split: ask the merges alone.
                found = self.merges.tokenize(word.decode("latin-1").translate(BYTE_CHARS))
                self[word] = array("I", [token.id for token in found]).tobytes()
            else:
                mixed.append(word)
        words = [word.decode() for word in mixed]
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ends = np.cumsum([len(word) + 1 for word in words])
        starts = np.fromiter((start for start, _ in found.offsets), np.int64, len(found.ids))
        cuts = [0, *(4 * np.searchsorted(starts, ends)).tolist()]
        ids = np.array(found.ids, "<u4").tobytes()
        self.update(zip(mixed, (ids[a:b] for a, b in zip(cuts, cuts[1:]))))


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """One memory of words per worker process, so that its later tasks start with it."""
    return WordIds(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_json: str, length: int, end_id: int) -> DataFrame:
    """``docs(doc_id, text)`` as pieces of at most ``length`` tokens; a document's ids end with ``end_id``.

    Returns doc_id, piece, start, length, ids (packed little-endian 32-bit numbers), and
    task and rank: the piece is its task's rank-th of this length, from 0.  A task that
    runs again numbers its pieces afresh, so write the result before using it twice.
    """
    schema = StructType(
        [
            StructField("doc_id", docs.schema["doc_id"].dataType),
            StructField("piece", IntegerType()),
            StructField("start", LongType()),
            StructField("length", LongType()),
            StructField("ids", BinaryType()),
            StructField("task", IntegerType()),
            StructField("rank", LongType()),
        ]
    )
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, task, seen = word_ids(tokenizer_json), TaskContext.get().partitionId(), [0] * (length + 1)
        for batch in (b.slice(at, 256) for b in batches for at in range(0, b.num_rows, 256)):
            row, piece, start, size, ids, rank = [], [], [], [], [], []
            for i, whole in enumerate(ids_of.of_texts(batch.column("text").to_pylist())):
                whole += end
                for k, at in enumerate(range(0, len(whole), 4 * length)):
                    part = whole[at : at + 4 * length]
                    n = len(part) // 4
                    row.append(i), piece.append(k), start.append(at // 4)
                    size.append(n), ids.append(part), rank.append(seen[n])
                    seen[n] += 1
            columns = [
                batch.column("doc_id").take(pa.array(row, pa.int64())),
                pa.array(piece, pa.int32()),
                pa.array(start, pa.int64()),
                pa.array(size, pa.int64()),
                pa.array(ids, pa.binary()),
                pa.array([task] * len(row), pa.int32()),
                pa.array(rank, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


class OpenBins:
    """Ranges of equally full bins, found by remaining capacity through a segment tree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        at = self.leaves + room
        self.filled[at] = bool(self.ranges[room])
        while at > 1:
            at //= 2
            self.filled[at] = self.filled[2 * at] or self.filled[2 * at + 1]

    def put(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.ranges[room].append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        found = self.ranges[room].pop()
        self._mark(room)
        return found

    def tightest(self, size: int) -> int | None:
        """The least remaining capacity of at least ``size`` that a bin has."""
        at = self.leaves + size
        while not self.filled[at]:
            while at & 1:  # a right child: nothing further right below this parent
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.filled[2 * at] else 2 * at + 1
        return at - self.leaves


def best_fit_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Best-fit decreasing over pieces of which only the number per length matters.

    Each row places a run of equally long pieces: from piece number ``first`` of its
    ``size``, ``per_bin`` go side by side into each bin from ``bin`` on, at ``offset``.
    Bins filled alike stay together as ranges, so the plan has a few rows per length,
    whatever the number of pieces.
    """
    bins, used, runs = OpenBins(capacity), 0, []
    for size in sorted(counts, reverse=True):
        placed, left = 0, counts[size]
        while left:
            room = bins.tightest(size)
            if room is None:
                room, first, count = capacity, used, -(-left // (capacity // size))
                used += count
            else:
                first, count = bins.take(room)
            per_bin = min(room // size, left)
            full = min(count, left // per_bin)
            runs.append((size, placed, per_bin, first, capacity - room))
            bins.put(room - per_bin * size, first, full)
            bins.put(room, first + full, count - full)
            placed, left = placed + full * per_bin, left - full * per_bin
    return pd.DataFrame(runs, columns=["size", "first", "per_bin", "bin", "offset"])


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to written ``pieces(length, task, rank, ...)``; drops task and rank.

    The driver sees one count per length, at most ``capacity`` numbers.
    """
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = best_fit_plan(totals, capacity).sort_values(["size", "first"])
    runs = plan.groupby("size")
    starts = {size: (run["first"].to_numpy(), run[["per_bin", "bin", "offset"]].to_numpy()) for size, run in runs}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), "int64")
        sizes, numbers = length.to_numpy(), number.to_numpy()
        for size in np.unique(sizes):
            mine = sizes == size
            first, run = starts[size]
            at = np.searchsorted(first, numbers[mine], "right") - 1
            per_bin, start, offset = run[at].T
            bin_no, slot = np.divmod(numbers[mine] - first[at], per_bin)
            out[mine] = np.stack([start + bin_no, offset + slot * size], 1)
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    earlier = "sum(n) over (partition by length order by task rows between unbounded preceding and 1 preceding)"
    offsets = counts.select("task", "length", F.coalesce(F.expr(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(offsets, ["task", "length"]).withColumn("at", place("length", F.col("before") + F.col("rank")))
    kept = [c for c in pieces.columns if c not in ("task", "rank")]
    return numbered.select(*kept, "at.sequence_id", "at.offset")


def written_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """``token_pieces`` of a tokenizer file, written once to the session's shared folder."""
    with open(tokenizer, encoding="utf-8") as file:  # sent along with the tasks
        pieces = token_pieces(docs, file.read(), length, end_id)
    path = fresh_dir(docs.sparkSession, "pieces")
    pieces.write.option("compression", "zstd").parquet(path)  # token ids pack well
    return docs.sparkSession.read.schema(pieces.schema).parquet(path)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Training sequences of at most ``length`` tokens from all rows of ``docs(doc_id, text, ...)``.

    Returns sequence_id, n_tokens, ids (packed little-endian 32-bit numbers) and parts, an
    array of (offset, doc_id, piece, length) in order.  Only documents longer than a
    sequence are cut.  A NULL or empty text is its end token alone; repeated rows are
    packed each.  An empty table gives no sequences.
    """
    placed = place_pieces(written_pieces(docs, tokenizer, length, end_id), length)
    inside = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids")))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), inside.alias("inside")).select(
        "sequence_id",
        "n_tokens",
        F.aggregate("inside", F.lit(b""), lambda ids, p: F.concat(ids, p.ids)).alias("ids"),
        F.transform("inside", lambda p: F.struct(p.offset, p.doc_id, p.piece, p.length)).alias("parts"),
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = written_pieces(table(spark, folder, "documents"), tokenizer, 4096, 1)
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 4096).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
