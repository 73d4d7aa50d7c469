from collections import defaultdict

import numpy as np

from txlab.llm.graph import connected, spanning_forest
from txlab.llm.near_dedup import document_near_duplicates, drop_near_duplicates, near_duplicates
from txlab.llm.shingles import MinHasher
from tests.llm.conftest import SCHEMA, rows


def shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def groups(texts):
    """The smallest id that links lead to, by comparing every pair that shares a shingle."""
    sets = {i: shingles(t) for i, t in texts.items()}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    first, holders = {}, defaultdict(list)
    for i in sorted(sets):
        if sets[i] in first:
            parent[i] = root(first[sets[i]])
        elif sets[i]:
            first[sets[i]] = i
            for s in sets[i]:
                holders[s].append(i)
    common = defaultdict(int)
    for ids in holders.values():
        for k, a in enumerate(ids):
            for b in ids[k + 1 :]:
                common[a, b] += 1
    for (a, b), n in common.items():
        if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_all_documents_match_pairwise_comparison(spark, tables):
    texts = {d.doc_id: d.text for d in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in document_near_duplicates(spark, tables).collect()}
    assert found == groups(texts)


def test_a_group_larger_than_a_block_stays_together(spark):
    """A chain: each text is linked with its neighbours only."""
    words = [f"w{i}" for i in range(4200)]
    texts = {i: " ".join(words[4 * i : 4 * i + 60]) for i in range(1000)}
    found = near_duplicates(spark.createDataFrame(rows(list(texts.items())), SCHEMA)).collect()
    assert {r.component_id for r in found} == {0} and [r.doc_id for r in found if r.kept] == [0]


def test_odd_rows(odd_docs, no_docs):
    found = {r.doc_id: r for r in near_duplicates(odd_docs).collect()}
    assert [found[i].component_id for i in (1, 2, 3)] == [1, 2, 3]  # without words: linked with nothing
    assert (found[5].component_id, found[7].component_id, found[8].n_shingles) == (4, 6, 1)
    assert found[None].kept
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 8, 9, 10, 10]
    assert near_duplicates(no_docs).count() == 0


def test_sketches_estimate_similarity():
    hasher, random = MinHasher(32, 4, 512), np.random.default_rng(0)
    for similarity, low, high in ((1.0, 0, 0), (0.75, 30, 90), (0.0, 120, 200)):
        shared = int(800 * similarity / (1 + similarity))
        sets = [random.integers(0, 2**63, 400, dtype=np.uint64) for _ in range(2)]
        sets[1][:shared] = sets[0][:shared]
        a, b = (hasher.odd_sketch(hasher.samples(s)).view(np.uint64) for s in sets)
        assert low <= np.bitwise_count(a ^ b).sum() <= high


def test_components_of_a_long_chain_and_a_star(spark):
    name = lambda i: i.to_bytes(2, "big")
    links = [(name(i), name(i + 1)) for i in range(60)] + [(name(200), name(i)) for i in range(300, 400)]
    found = {r.node: r.root for r in connected(spark.createDataFrame(links, "a binary, b binary")).collect()}
    assert {found[name(i)] for i in range(61)} == {name(0)}
    assert {found[name(i)] for i in range(300, 400)} == {name(200)}


def test_forest_connects_what_links_connect():
    linked = np.zeros((6, 6), bool)
    for a, b in ((0, 1), (1, 2), (0, 2), (4, 5)):
        linked[a, b] = linked[b, a] = True
    assert len(spanning_forest(linked)[0]) == 3
