"""Small corpora with the rows that break text jobs."""

from __future__ import annotations

import os
import random

import pytest

WORDS = "the a of and river stone cloud walks slowly under bright old bridge tonight".split()

#: Columns beyond doc_id and text carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept int, row string, score int, m int, node int"


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def rows(texts: list[tuple]) -> list[tuple]:
    return [(i, t, "en", "a", len(t or ""), 7, "r", 7, 7, 7) for i, t in texts]


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple]:
    """(doc_id, text): NULLs, empty, blank, huge and repeated ones, one row twice, one NULL doc_id."""
    long = prose(1, 40_000)
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, long), (5, long), (6, prose(2, 60)), (7, prose(2, 60)),
        (8, "short é𝄞 text"), (9, "x" * 50_000), (10, prose(3, 80)), (10, prose(3, 80)), (None, prose(4, 70)),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    return spark.createDataFrame(rows(odd_texts), SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
