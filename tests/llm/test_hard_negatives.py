import math
import random

import numpy as np
import pytest

from loanlens.llm.hard_negatives import CoverTree, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, is_anchor, positives=5, negatives=3):
    points = {i: (y, [math.floor(256 * x) for x in v]) for i, v, y, _ in rows
              if i is not None and y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, v) in points.items():
        if not is_anchor(a):
            continue
        score = {i: sum(p * q for p, q in zip(v, w)) for i, (_, w) in points.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if points[i][0] == label][:positives]:
            low = [i for i in ranked if points[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(a, p, k + 1, n, score[p], score[n]) for k, n in enumerate(low[:negatives])}
    return out


def clustered(rng, n, width=6):
    """Invented vectors: some anywhere, some close to or equal to a few centres."""
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    for i in range(n):
        c, spread = rng.choice(centres), rng.choice([0, 0.01, 0.2, 3])
        yield i, [float(np.float32(x + rng.gauss(0, spread) if spread else x)) for x in c], rng.randrange(3), "clash"


@pytest.mark.parametrize("block", [32768, 20])
def test_equals_brute_force(spark, block):
    rng = random.Random(7)
    rows = list(clustered(rng, 900))
    rows += [(900, None, 1, ""), (905, [1.0, None], 1, ""), (910, [1.0, float("nan")], 1, ""), (915, [float("inf")], 2, ""),
             (920, [1.0] * 6, None, ""), (925, [], 1, ""), (930, [2.0], 1, ""), (935, [0.0] * 6, 0, ""), (None, [1.0] * 6, 1, "")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = mine_hard_negatives(df, "vec_id % 15 = 0", anchor_block=block, tree_rows=130)
    want = brute_force(rows, lambda i: i % 15 == 0)
    assert len(want) > 500
    assert {tuple(r) for r in got.collect()} == want


def test_repeated_rows_count_once(spark):
    rows = list(clustered(random.Random(3), 60))
    df = spark.createDataFrame(rows + rows[:20], SCHEMA)
    assert {tuple(r) for r in mine_hard_negatives(df, "vec_id < 9").collect()} == brute_force(rows, lambda i: i < 9)


def test_nothing_to_search(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id = 0").count() == 0
    alone = spark.createDataFrame([(0, [1.0], 1, "")], SCHEMA)
    assert mine_hard_negatives(alone, "vec_id = 0").count() == 0


def test_balls_cover_their_vectors():
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(40, 5)), 20, 0) + rng.normal(size=(800, 5)) * 0.01
    tree = CoverTree(vectors, np.arange(800), np.zeros(800, int))
    query = rng.normal(size=5)

    def leaves(node):
        children = range(tree.begin[node], tree.end[node])
        return [x for c in children for x in (leaves(c) if tree.radius[c] else [c])]

    assert sorted(tree.ids[leaves(0)]) == list(range(800))
    for node in np.flatnonzero(tree.radius):
        low, high = tree.bounds(tree.vectors[node] @ query, tree.radius[node], query @ query)
        scores = tree.vectors[leaves(node)] @ query
        assert low <= scores.min() and scores.max() <= high
