import hashlib
import re
from collections import defaultdict

import pytest

from txlab.llm.exact_dedup import document_duplicates, drop_exact_duplicates, exact_duplicates


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_all_documents_match_plain_grouping(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    groups = defaultdict(list)
    for d in docs:
        groups[normal(d.text)].append(d.doc_id)
    expected = {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    assert {tuple(r) for r in document_duplicates(spark, tables).collect()} == expected


def test_odd_rows(odd_docs):
    found = {r.doc_id: r for r in exact_duplicates(odd_docs).collect()}
    assert (found[1].keep_id, found[2].keep_id, found[2].group_size) == (1, 1, 2)  # NULL equals empty
    assert found[3].keep_id == 3  # a blank text is one space
    assert (found[5].keep_id, found[5].kept) == (4, False)
    assert found[10].group_size == 2 and found[None].kept


def test_kept_rows_keep_their_columns_and_repeated_ones_become_one(odd_docs, no_docs):
    kept = drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 4, 6, 8, 9, 10]
    assert drop_exact_duplicates(no_docs).count() == exact_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("salts", [1, 3])
def test_salts_do_not_change_the_result(odd_docs, salts):
    assert sorted(map(str, exact_duplicates(odd_docs, salts).collect())) == sorted(map(str, exact_duplicates(odd_docs).collect()))
