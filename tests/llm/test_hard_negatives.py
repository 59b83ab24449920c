"""Hard negatives against plain loops over all pairs, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from foliolake.llm import hard_negatives
from foliolake.llm.hard_negatives import mine_negatives, strassen

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score string, size string"


def brute_force(rows, is_anchor):
    whole = {}
    for key, vector, label, *_ in rows:
        if key is None or label is None or not vector or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, vector)
        whole[key] = min(whole.get(key, row), row)
    whole = {k: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for k, (label, v) in whole.items()}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1], strict=True))
    out = []
    for a in filter(is_anchor, whole):
        others = [k for k in whole if k != a and len(whole[k][1]) == len(whole[a][1])]
        ranked = sorted(others, key=lambda k: (-score(a, k), k))
        for p in [k for k in ranked if whole[k][0] == whole[a][0]][:5]:
            best = score(a, p)
            window = [k for k in ranked if whole[k][0] != whole[a][0] and 50 * best <= 100 * score(a, k) <= 95 * best]
            out += [(a, p, i, n, best, score(a, n)) for i, n in enumerate(window[:3], 1)]
    return sorted(out)


def test_negatives_equal_a_search_over_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 4)
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 16)
    draw = np.random.default_rng(5)
    rows = [(i, (draw.integers(-3, 9, 6) / 8).tolist(), int(draw.integers(0, 4)), "x", "y", "z") for i in range(150)]
    rows += [(150 + i, rows[3][1], i % 4, "x", None, "z") for i in range(12)]  # copies of one vector: ties
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [0.0] * 6, [1.0, 2.0]]
    rows += [(200 + 5 * i, v, 1, None, None, None) for i, v in enumerate(odd)]
    rows += [(300, [1.0] * 6, None, None, None, None), (None, [1.0] * 6, 1, None, None, None), rows[10], (10, [0.5] * 6, 9, "x", "y", "z")]
    got = mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect())) == brute_force(rows, lambda k: k % 5 == 0)


def test_no_rows_and_no_anchors_give_nothing(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], 1, "", "", ""), (2, [1.0, 2.0], 1, "", "", "")], SCHEMA)
    assert mine_negatives(rows.limit(0), F.col("vec_id") > 0).count() == 0
    assert mine_negatives(rows, F.lit(None).cast("boolean")).count() == 0
    assert mine_negatives(rows, F.col("vec_id") > 0).count() == 0  # positives, but no other label


def test_strassen_is_exact_beyond_floating_point():
    draw = np.random.default_rng(6)
    for shape in ((1, 1, 1), (70, 65, 131), (33, 300, 40), (64, 64, 0)):
        for most in (5, 1 << 27):
            a, b = draw.integers(-most, most, shape[:2]), draw.integers(-most, most, shape[1:])
            assert (strassen(a, b) == (a.astype(object) @ b.astype(object) if b.size else a @ b)).all()
