"""Hard negatives against a comparison of all vectors."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from logfold.llm import hard_negatives as hard


def expected_negatives(rows, scale=256, positives=5, negatives=3):
    whole = []
    for key, label, v in rows:
        if key is not None and label is not None and v and None not in v and np.isfinite(v).all():
            whole.append((key, label, [int(np.floor(scale * x)) for x in v]))
    out = []
    for at, (anchor, label, a) in enumerate(whole):
        if anchor % 50:
            continue
        scores = [(-sum(p * q for p, q in zip(a, b)), key, own) for i, (key, own, b) in enumerate(whole) if i != at and len(b) == len(a)]
        for score, key, _ in sorted(s for s in scores if s[2] == label)[:positives]:
            fits = sorted(s for s in scores if s[2] != label and -50 * score <= -100 * s[0] <= -95 * score)
            out += [(anchor, key, n, other, -score, -s) for n, (s, other, _) in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("part", [8192, 40])
def test_negatives_equal_a_comparison_of_all_vectors(spark, monkeypatch, part):
    monkeypatch.setattr(hard, "PART", part)
    monkeypatch.setattr(hard, "ANCHORS", part)
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 1, (9, 6))
    rows = [(i, int(rng.integers(3)), (centres[i % 9] * (1 + i % 4) + rng.normal(0, 0.3, 6)).round(2).tolist()) for i in range(900)]
    rows += [rows[100], rows[100], (50, 1, rows[7][2]), (1000, None, [1.0] * 6), (1050, 1, None), (1100, 1, []), (1150, 2, [1.0, None] * 3)]
    rows += [(1200, 1, [float("nan")] * 6), (None, 1, [9.0] * 6), (1250, 1, [0.0] * 6), (1300, 2, [1.0, 2.0]), (1301, 2, [2.0, 2.0]), (1302, 1, [1.0, 1.5])]
    rows += [(2000 + i, 1, [1.0] * 6) for i in range(200)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, label int, v array<double>, score string")
    got = hard.hard_negatives(df, "vec_id", "label", "v", F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == expected_negatives(rows)
    empty = hard.hard_negatives(df.limit(0), "vec_id", "label", "v", F.col("vec_id") % 50 == 0)
    assert empty.count() == 0 and empty.columns == got.columns


def test_bounds_hold_for_scores_of_any_size():
    rng = np.random.default_rng(8)
    x = np.floor(rng.normal(0, 1, (300, 5)) * 10.0 ** rng.integers(0, 12, (300, 1)))
    x[5], x[6], x[7] = 0, x[8], -x[8]
    norms, angles = hard.norms_and_angles(x, x[:20])
    low, high = hard.score_bounds(norms[:, None], angles[:, None], norms, norms, angles, angles)
    scores = hard.whole_products(x, x)
    assert ((low <= scores) & (scores <= high)).all()
    huge = np.array([[2.0**60, 2.0**60, 1.0]])
    assert hard.whole_products(huge, np.array([[1.0, -1.0, 3.0], [2.0**60, 0, 0]])).tolist() == [[3, 2**63 - 1]]


def test_rows_are_scored_without_bounds_of_their_own(monkeypatch):
    """Vectors in all directions, where bounds exclude next to nothing: they are only taken for blocks."""
    taken = []
    monkeypatch.setattr(hard, "score_bounds", lambda *a, find=hard.score_bounds: taken.append(find(*a)) or taken[-1])
    rng = np.random.default_rng(9)
    x = np.floor(rng.normal(0, 99, (1500, 24)))
    norms, angles = hard.norms_and_angles(x, x[:8])
    data = pd.DataFrame({"x": list(x), "angles": list(angles), "norm": norms, "row": range(1500), "key": range(1500), "code": np.arange(1500) % 4})
    asked = data[:300].assign(low=[[0, -500]] * 300, high=[[9000, 500]] * 300)
    got = hard.search_part(data, asked, False, 2)
    expected = []
    for i, scores in enumerate(x[:300] @ x.T):
        for wish, (low, high) in enumerate([(0, 9000), (-500, 500)]):
            fits = sorted((-s, j) for j, s in enumerate(scores) if j % 4 != i % 4 and low <= s <= high)
            expected += [(i, wish, j, j, -s) for s, j in fits[:2]]
    assert got == expected
    assert sum(low.size for low, _ in taken) < 300 * 1500 / 100
