"""Hard negatives and tree searches against versions that compare everything."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import hard_negatives
from tidewater.llm.box_tree import BoxTree, exact_product

SCHEMA = "vec_id long, embedding array<float>, label int, tree string, rank int"


def plain_negatives(rows):
    """Every pair scored with Python's whole numbers; rows are (id, vector, label)."""
    kept = {key: ([math.floor(256 * float(np.float32(x))) for x in vector], label) for key, vector, label in rows}
    expected = set()
    for anchor, (own, label) in kept.items():
        if anchor % 10:
            continue
        scores = {key: sum(a * b for a, b in zip(own, other, strict=True)) for key, (other, _) in kept.items()}
        ranked = sorted(kept, key=lambda key: (-scores[key], key))
        for positive in [key for key in ranked if key != anchor and kept[key][1] == label][:5]:
            goal = scores[positive]
            fit = [k for k in ranked if kept[k][1] != label and 30 * goal <= 100 * scores[k] <= 90 * goal]
            for rank, negative in enumerate(fit[:10], 1):
                expected.add((anchor, positive, rank, negative, goal, scores[negative]))
    return expected


@pytest.mark.parametrize("tree_rows, anchor_rows", [(64, 7), (4096, 2048)])
def test_negatives_equal_a_plain_version(spark, monkeypatch, tree_rows, anchor_rows):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", anchor_rows)
    random = np.random.default_rng(5)
    vectors = random.normal(size=(300, 6)).round(1)
    vectors[100:160] = vectors[100]  # many copies of one vector
    vectors[7] = 0
    rows = [(key, vector.tolist(), int(key % 4)) for key, vector in enumerate(vectors)]
    odd = [(None, [1.0] * 6, 1), (900, None, 1), (910, [1.0] * 6, None), (920, [1.0, None] * 3, 1), (930, [], 1),
           (940, [float("nan")] * 6, 2), (950, [float("inf")] * 6, 2), (960, [1.0], 2), rows[10], rows[10]]
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows + odd], SCHEMA)
    found = hard_negatives.mine_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == plain_negatives(rows)


def test_empty_table_has_no_negatives(spark):
    assert not hard_negatives.mine_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect()


def test_products_stay_exact_beyond_doubles():
    large = np.array([[2**31 - 1, 1], [2**30, 3]], dtype=np.int64)
    assert exact_product(large, large[0]).tolist() == [(2**31 - 1) ** 2 + 1, 2**30 * (2**31 - 1) + 3]


def test_tree_leaves_out_boxes_that_cannot_matter():
    random = np.random.default_rng(1)
    vectors = random.integers(-50, 50, size=(20_000, 3))
    tree = BoxTree.pack(vectors, np.arange(20_000), np.zeros(20_000))
    search = tree.searcher(np.array([3, -2, 1]))
    scores = vectors @ search.query
    best = sorted(((int(s), i) for i, s in enumerate(scores) if s <= 100), key=lambda pair: (-pair[0], pair[1]))
    assert search.best(7, lambda ids, labels: labels == 0, 20, 100) == best[:7]
    assert len(search.scores) < len(tree.levels[0][2]) / 2
