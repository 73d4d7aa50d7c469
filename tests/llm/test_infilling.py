import hashlib
import random

import pytest
from pyspark.sql import functions as F

from txlab.llm.infilling import TOKEN, SkipList, document_infilling, fill_in_middle, restored


def test_skip_list_offsets_equal_plain_sums():
    lengths = [random.Random(3).randint(1, 30) for _ in range(700)]
    for n in (0, 1, 4, 5, 64, 65, 700):
        tokens = SkipList(lengths[:n], step=4)
        assert [tokens.offset(rank) for rank in range(n + 1)] == [sum(lengths[:rank]) for rank in range(n + 1)]


def test_every_document_comes_back(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    originals = {d.doc_id: hashlib.sha256((d.text or "").encode()).hexdigest() for d in docs}
    result = document_infilling(spark, tables).collect()
    assert {r.doc_id: r.restored_sha256 for r in result} == originals
    moved = [r for r in result if r.form != "plain"]
    assert all((r.output_sha256 == r.restored_sha256) == (r.form == "plain") for r in result)
    assert 0.4 < len(moved) / len(result) < 0.6
    assert 0.7 < sum(r.form == "spm" for r in moved) / len(moved) < 0.9


@pytest.mark.parametrize("suffix_first", [0, 100])
def test_cuts_fall_between_tokens(odd_docs, odd_texts, suffix_first):
    result = fill_in_middle(odd_docs, share=100, suffix_first=suffix_first)
    rows = result.withColumn("back", restored(F.col("text"), F.col("form"))).collect()
    assert sorted((r.doc_id or 0, r.back) for r in rows) == sorted((i or 0, t or "") for i, t in odd_texts)
    for r in rows:
        tokens = TOKEN.findall(r.back)
        assert r.n == len(tokens)
        if not r.back:
            assert (r.form, r.prefix_chars) == ("plain", None)
            continue
        edges = {0}
        for token in tokens:
            edges.add(max(edges) + len(token))
        assert {r.prefix_chars, r.prefix_chars + r.middle_chars} <= edges
        prefix, middle, suffix = r.back[: r.prefix_chars], r.back[r.prefix_chars :][: r.middle_chars], r.back[r.prefix_chars + r.middle_chars :]
        assert r.text == (f"<S>{suffix}<P>{prefix}<M>{middle}" if suffix_first else f"<P>{prefix}<S>{suffix}<M>{middle}")


def test_marked_and_missing_texts_stay_plain(spark, no_docs):
    docs = spark.createDataFrame([(1, "holds a <M> mark"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r)[2:] for r in fill_in_middle(docs, share=100).orderBy("doc_id").collect()] == [
        ("plain", None, None, "holds a <M> mark"), ("plain", None, None, ""), ("plain", None, None, ""),
    ]
    assert fill_in_middle(no_docs).count() == 0
