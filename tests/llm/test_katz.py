import math
import random
import tracemalloc
import zlib

import numpy as np
import pytest

from txlab.llm.corpus_scores import CorpusModel
from txlab.llm.lexicon import END, Lexicon

WORDS = [f"w{i}" for i in range(12)]


@pytest.fixture(scope="module")
def corpus(spark):
    pick = random.Random(1)
    texts = [" ".join(pick.choices(WORDS, weights=[2.0**-k for k in range(12)], k=pick.randint(0, 30))) for _ in range(80)]
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


def test_dealing_texts_takes_bounded_memory():
    """However many texts a task gets, it holds few of their words and grams at once."""
    model = CorpusModel(Lexicon({END: 1, b"common": 2}, np.array([0, 10, 1000]), 2, 1010, 2), {}, 4)
    texts = ((i, i, True, "common " * 500 + f"scarce{i} " * 500) for i in range(1200))
    tracemalloc.start()
    try:
        dealt = sum(len(data) > 0 for _, (_, data) in model.deal_texts(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert dealt > 16 and peak < 80 * (1 << 20)
