"""Encode texts as the likeliest sentence pieces, and decode them again."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from txlab.sources import table

MARK = "▁"  # stands for a space inside pieces


class DoubleArray:
    """A trie over bytes in two arrays: the child of node s by byte c is t = base[s] + c if check[t] = s."""

    def __init__(self, keys: dict[bytes, int]):
        self.base, self.check, self.value = [0], [-1], [-1]
        self.next_free = 1  # where to look for room
        ordered = sorted(keys)
        todo = [(0, 0, len(ordered), 0)]
        while todo:
            node, first, last, depth = todo.pop()
            if len(ordered[first]) == depth:  # the key that ends here sorts before the longer ones
                self.value[node] = keys[ordered[first]]
                first += 1
            starts: dict[int, int] = {}
            for i in range(first, last):
                starts.setdefault(ordered[i][depth], i)
            if not starts:
                continue
            base = self._room_for(list(starts))
            self.base[node] = base
            for byte in starts:
                self.check[base + byte] = node
            for (byte, start), end in zip(starts.items(), [*list(starts.values())[1:], last]):
                todo.append((base + byte, start, end, depth + 1))

    def _room_for(self, codes: list[int]) -> int:
        """The first base whose cells for all codes are free; crowded stretches are left behind."""
        at, tries = max(self.next_free, codes[0] + 1), 0
        while True:
            base = at - codes[0]
            missing = base + 256 - len(self.check)
            if missing > 0:
                self.base += [0] * (missing + 4096)
                self.check += [-1] * (missing + 4096)
                self.value += [-1] * (missing + 4096)
            if all(self.check[base + c] == -1 for c in codes):
                self.next_free = at if tries > 64 else self.next_free
                return base
            at, tries = at + 1, tries + 1


class PieceCoder:
    """Splits text into the pieces whose log scores have the greatest sum.

    A character that no piece holds becomes its UTF-8 bytes.  ``ranked`` is for vocabularies
    whose scores are the order of merges: a piece's probability is then taken to fall with
    its rank, as Zipf's law has it.
    """

    def __init__(self, model: bytes, ranked: bool):
        source = SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        text = [i for i in ids if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i))]
        pieces = {i: source.id_to_piece(i) for i in text}
        self.score = [0.0] * len(ids)
        for rank, i in enumerate(sorted(text, key=lambda i: (-source.get_score(i), i)), 1):
            self.score[i] = -log(rank + 1) if ranked else source.get_score(i)
        self.missing = min(self.score) - 10  # of a character without a piece
        self.trie = DoubleArray({p.encode(): i for i, p in pieces.items()})
        self.byte_ids = {int(source.id_to_piece(i)[3:5], 16): i for i in ids if source.is_byte(i)}
        byte_of = {i: bytes([b]) for b, i in self.byte_ids.items()}
        self.spelled = [byte_of.get(i) or pieces.get(i, "").replace(MARK, " ").encode() for i in ids]
        crossing = any(re.search(f"[^{MARK}]{MARK}|\n", p) for p in pieces.values())
        self.unit = re.compile("(?s).+" if crossing else f"{MARK}+[^{MARK}\n]*|[^{MARK}\n]+|\n")

    def best_pieces(self, text: bytes) -> list[int]:
        """The best path through all pieces found at each place of a text (Viterbi)."""
        base, check, value, weight = self.trie.base, self.trie.check, self.trie.value, self.score
        n = len(text)
        best, start, piece = [0.0] + [float("-inf")] * n, [0] * (n + 1), [-1] * (n + 1)
        at = 0
        while at < n:
            lead = text[at]
            size = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
            so_far, node, alone = best[at], 0, False
            for end in range(at, n):
                child = base[node] + text[end]
                if check[child] != node:
                    break
                node = child
                if (found := value[node]) >= 0:
                    alone |= end + 1 - at == size
                    if (score := so_far + weight[found]) > best[end + 1]:
                        best[end + 1], start[end + 1], piece[end + 1] = score, at, found
            if not alone and so_far + self.missing > best[at + size]:
                best[at + size], start[at + size], piece[at + size] = so_far + self.missing, at, -1
            at += size
        out: list[int] = []
        while n:
            out.extend([piece[n]] if piece[n] >= 0 else [self.byte_ids[b] for b in reversed(text[start[n] : n])])
            n = start[n]
        return out[::-1]

    def decode(self, ids: np.ndarray) -> str:
        """The text of pieces: marks are spaces, the first of which was added when encoding."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


class UnitIds(dict):
    """Packed ids of the stretches of text that no piece reaches across, remembered if short."""

    def __init__(self, coder: PieceCoder, most: int = 500_000, longest: int = 48):
        self.coder, self.most, self.longest = coder, most, longest

    def __missing__(self, unit: str) -> bytes:
        ids = np.array(self.coder.best_pieces(unit.encode()), "<i4").tobytes()
        if len(unit) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[unit] = ids
        return ids

    def of_text(self, text: str | None) -> np.ndarray:
        marked = (MARK + text.replace(" ", MARK)) if text else ""
        return np.frombuffer(b"".join(map(self.__getitem__, self.coder.unit.findall(marked))), "<i4")


def encode_pieces(docs: DataFrame, coder: PieceCoder) -> DataFrame:
    """``docs(doc_id, text, ...)`` as piece ids: doc_id, ids, n_bytes (ids that are single bytes), round_trip.

    round_trip says whether the ids decode to the text exactly.  A NULL or empty text has
    no ids; a text that holds the mark itself reads as a space there.  Repeated rows are
    encoded each.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, single = UnitIds(coder), np.array(list(coder.byte_ids.values()))
        for batch in batches:
            ids, n_bytes, same = [], [], []
            for text in batch.column("text"):
                found = ids_of.of_text(text.as_py())
                ids.append(found), n_bytes.append(int(np.isin(found, single).sum()))
                same.append(coder.decode(found) == (text.as_py() or ""))
            columns = [batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(n_bytes, pa.int32()), pa.array(same)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "n_bytes", "round_trip"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {doc_type}, ids array<int>, n_bytes int, round_trip boolean")


def decode_pieces(encoded: DataFrame, coder: PieceCoder) -> DataFrame:
    """Texts of ``encoded(doc_id, ids, ...)``: doc_id, text.  NULL ids give an empty text."""
    doc_type = encoded.schema["doc_id"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [coder.decode(np.array(ids or [], np.int64)) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {doc_type}, text string")


def load_coder(path: str, ranked: bool = True) -> PieceCoder:
    """A coder for a SentencePiece model file; tasks get its tables, not the path."""
    with open(path, "rb") as file:
        return PieceCoder(file.read(), ranked)


def document_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Sentence pieces of every document."""
    coder = load_coder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_pieces(table(spark, folder, "documents"), coder).withColumn("n_ids", F.size("ids"))
