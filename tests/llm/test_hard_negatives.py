"""Hard negatives against a comparison of every two rows."""

import random

from pyspark.sql import functions as F

from ledgerkit.llm import hard_negatives

SCHEMA = "id bigint, label int, vector array<bigint>, rank string, score string, block string"


def brute(rows, anchors, positives=5, negatives=3):
    rows = [(i, l, v) for i, l, v in rows if l is not None and v and None not in v]
    out = []
    for a, label, v in rows:
        if not anchors(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, l) for i, l, w in rows if i != a)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            good = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            out += [(a, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(good[:negatives], 1)]
    return sorted(out)


def check(spark, rows, every):
    df = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(3)
    got = sorted(map(tuple, hard_negatives.mine(df, F.col("id") % every == 0).collect()))
    assert got == brute(rows, lambda i: i % every == 0)
    return got


def test_all_pairs(spark, monkeypatch):
    """Clusters of directions, many equal vectors and scores, a label with one row, and several blocks of rows and of anchors."""
    rng = random.Random(3)
    centres = [[rng.randint(-40, 40) for _ in range(8)] for _ in range(6)]
    rows = [(i, rng.choice([0, 1, 1, 1, 2]), [x + rng.randint(-9, 9) for x in rng.choice(centres)]) for i in range(700)]
    rows += [(i, i % 3, centres[0]) for i in range(700, 1000)] + [(1000, 9, centres[1])]
    whole = check(spark, rows, 10)
    assert len(whole) > 500
    monkeypatch.setattr(hard_negatives, "BLOCK", 40)
    monkeypatch.setattr(hard_negatives, "TOGETHER", 3)
    assert check(spark, rows, 10) == whole


def test_odd_rows(spark):
    rows = [(0, None, [1, 2]), (10, 1, None), (20, 1, []), (30, 1, [None, 3]), (40, 1, [0, 0]), (50, 1, [4, 4]), (51, 2, [3, 4]), (52, 1, [5, 5]),
            (53, 2, [-3, -4]), (60, 3, [-4, -4]), (61, 3, [4, 4])]
    assert {r[0] for r in check(spark, rows, 10)} == {40, 50}
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(empty, F.col("id") % 10 == 0).isEmpty()
