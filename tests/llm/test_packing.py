import os
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from txlab.llm.packing import WordIds, best_fit_plan, document_pieces, pack_documents


def best_fit(sizes, capacity):
    """The number of bins that best-fit decreasing uses, one piece at a time."""
    room, used = [], 0
    for size in sorted(sizes, reverse=True):
        at = bisect_left(room, size)
        used += at == len(room)
        insort(room, (room.pop(at) if at < len(room) else capacity) - size)
    return used


@settings(max_examples=150, deadline=None)
@given(st.integers(1, 60).flatmap(lambda cap: st.tuples(st.just(cap), st.lists(st.integers(1, cap), max_size=150))))
def test_runs_equal_placing_pieces_one_by_one(case):
    capacity, sizes = case
    counts, bins = Counter(sizes), defaultdict(list)
    for size, runs in best_fit_plan(dict(counts), capacity).groupby("size"):
        runs = runs.sort_values("first")
        for run, end in zip(runs.itertuples(), [*runs["first"][1:], counts[size]]):
            for i in range(end - run.first):
                bins[run.bin + i // run.per_bin].append((run.offset + i % run.per_bin * size, size))
    assert sum(map(len, bins.values())) == len(sizes) and len(bins) == best_fit(sizes, capacity)
    for inside in bins.values():
        at = 0
        for offset, size in sorted(inside):
            assert offset == at
            at += size
        assert at <= capacity


def test_all_documents_are_packed_whole(spark, tables, tokenizer_dir):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    expected = {}
    for d in spark.read.parquet(f"{tables}/documents.parquet").collect():
        ids = np.array([*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 1], "<u4")
        for at in range(0, len(ids), 4096):
            part = ids[at : at + 4096]
            expected[d.doc_id, at // 4096] = (at, len(part), zlib.crc32(part.tobytes()))
    found = document_pieces(spark, tables).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in found} == expected
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    assert len(sequences) == best_fit([r.length for r in found], 4096)
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_odd_rows(spark, odd_docs, no_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    packed = pack_documents(odd_docs, path, length=512).collect()
    assert all(len(r.ids) == 4 * r.n_tokens <= 2048 for r in packed)
    starts = [p.doc_id for r in packed for p in r.parts if p.piece == 0]
    assert len(starts) == odd_docs.count() and starts.count(10) == 2
    assert pack_documents(no_docs, path).count() == 0


def test_words_together_give_the_ids_of_whole_texts(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as file:
        words = WordIds(file.read())
    texts = ["It's, THE end.&& 3.5, x.\tY!.", "a<|endoftext|>b <|ENDOFTEXT|>", "́x é É İ ΣΑΣ", "x y\x1cz", "", "don't. 'S ,. ."]
    for text, ids in zip(texts, words.of_texts(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
