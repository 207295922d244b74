import numpy as np
import pytest
from pyspark.sql import functions as F

from rebill.llm.hard_negatives import Segment, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, score string"


def plain_negatives(rows, every):
    """The same by comparing every anchor with every row."""
    whole = {i: (label, [int(np.floor(256 * float(x))) for x in vector]) for i, vector, label in rows}
    found = []
    for anchor in (i for i in whole if i % every == 0):
        label, vector = whole[anchor]
        score = {i: sum(a * b for a, b in zip(vector, other)) for i, (_, other) in whole.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if whole[i][0] == label][:5]:
            fits = [i for i in order if whole[i][0] != label and 50 * score[positive] <= 100 * score[i] <= 95 * score[positive]]
            found += [(anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(fits[:3], 1)]
    return sorted(found)


def mined(spark, rows, every):
    table = spark.createDataFrame([(*row, "own", "own") for row in rows], SCHEMA).repartition(4)
    return sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % every == 0).collect()))


@pytest.mark.parametrize("size, noise", [(20, 0.5), (3, 2.0), (9, 0.0)])
def test_equals_comparison_with_every_row(spark, size, noise):
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(4, size))
    rows = []
    for i in range(400):
        vector = centres[i % 4] + noise * rng.normal(size=size)
        rows.append((i, (vector / np.linalg.norm(vector)).astype(np.float32).tolist(), int(rng.integers(3))))
    want = plain_negatives(rows, 10)
    assert mined(spark, rows, 10) == want
    assert want or noise == 0


def test_rows_that_take_no_part(spark):
    good = [(0, [1.0, 0.0], 1), (1, [1.0, 0.1], 1), (2, [0.7, 0.1], 2), (3, [-1.0, 0.0], 3), (5, [-0.9, 0.0], 3)]
    odd = [(4, [0.7, None], 2), (6, [0.7, float("nan")], 2), (7, [0.7, float("inf")], 2), (8, None, 2), (9, [0.7, 0.1], None), (10, [], 2), (None, [0.7, 0.1], 2)]
    assert mined(spark, good + odd, 1) == plain_negatives(good, 1) != []
    assert mined(spark, good + good, 1) == plain_negatives(good, 1)
    assert mined(spark, odd, 1) == mined(spark, [], 1) == []


def test_index_leaves_out_the_start_of_vectors():
    vectors = np.zeros((5, 24))
    vectors[:, 16] = 100
    vectors[0, 0] = 90
    segment = Segment(np.arange(5), np.zeros(5), vectors)
    assert [values.shape[1] for _, values in segment.lists] == [1, 1, 5]
    partial, rest = segment.partial_scores(vectors)
    assert (partial + rest + 1e-6 >= vectors @ segment.vectors.T).all() and (partial - rest - 1e-6 <= vectors @ segment.vectors.T).all()
