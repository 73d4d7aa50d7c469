import numpy as np
import pytest
from pyspark.sql import functions as F

from txlab.llm.box_tree import BoxTree
from txlab.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score int, `group` string"


def frame(spark, rows):
    return spark.createDataFrame([(i, label, v, 7, "x") for i, label, v in rows], SCHEMA)


def expected(rows, anchors, k=5, low=80, high=100):
    """Every anchor against every row, one by one."""
    fit = [(i, label, np.floor(np.float64(np.float32(v)) * 256)) for i, label, v in rows if None not in (i, label, v) and None not in v]
    fit = [r for r in fit if np.isfinite(r[2]).all()]
    out = set()
    for i, label, v in fit:
        if not anchors(i):
            continue
        scored = sorted({(-int(v @ w), j, m == label) for j, m, w in fit if j != i and len(w) == len(v)})
        for s, p, _ in [x for x in scored if x[2]][:k]:
            hard = [(-t, j) for t, j, same in scored if not same and low * -s <= 100 * -t <= high * -s][:k]
            out |= {(i, p, rank, j, -s, t) for rank, (t, j) in enumerate(hard, 1)}
    return out


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_equals_scoring_every_pair(spark, spread):
    """Tight clusters, where boxes rule each other out, and vectors without any order."""
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 6))
    rows = [(i, int(random.integers(3)), (centres[i % 12] + spread * random.normal(size=6)).tolist()) for i in range(900)]
    result = found(hard_negatives(frame(spark, rows), F.col("vec_id") % 50 == 0))
    assert result == expected(rows, lambda i: i % 50 == 0) and result


def test_ties_negative_scores_and_copies(spark):
    """A third of the rows are one vector; many scores are equal, zero or negative."""
    random = np.random.default_rng(6)
    rows = [(i, i % 4, [1.0, 0.5] if i % 3 == 0 else random.integers(-2, 3, 2).astype(float).tolist()) for i in range(400)]
    rows += rows[:40]
    assert found(hard_negatives(frame(spark, rows), F.col("vec_id") < 30)) == expected(rows, lambda i: i < 30)


def test_odd_rows_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, 0, [1.0, 0.0]), (2, 0, [0.9, 0.1]), (3, 1, [0.8, 0.1]), (4, None, [0.9, 0.0]), (5, 1, None), (6, 1, [nan, 1.0]),
        (7, 1, [None, 1.0]), (8, 1, [0.85, inf]), (None, 1, [0.85, 0.0]), (9, 1, [0.85, 0.0, 0.0]), (10, 0, []), (11, 1, []),
        (12, 0, []),
    ]
    result = found(hard_negatives(frame(spark, rows), F.lit(True)))
    assert result == expected(rows, lambda i: True)
    assert (1, 2, 1, 3, 256 * 230, 256 * 204) in result
    assert hard_negatives(frame(spark, []), F.lit(True)).count() == 0
    assert hard_negatives(frame(spark, rows), F.lit(False)).count() == 0


def test_boxes_that_cannot_matter_are_skipped():
    random = np.random.default_rng(8)
    vectors = np.concatenate([random.normal(c, 0.01, (500, 3)) for c in np.eye(3) * 10])
    tree = BoxTree(np.arange(1500), np.zeros(1500), vectors, leaf=50)
    asked = np.array([[1.0, 0.0, 0.0]])
    leaves = list(tree.best_first(tree.bounds(asked), 0, lambda least, greatest: greatest > 5))
    scores = np.concatenate([tree.vectors[leaf] @ asked[0] for leaf in leaves])
    assert len(scores) < 700 and (scores > 5).sum() == 500
