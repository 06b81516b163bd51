"""Hard negatives against a brute-force search, with ties, copies and unusable rows."""

import numpy as np
import pytest

from tillstar.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<double>, score string"


def brute_force(rows, anchors):
    """The mined rows from all inner products."""
    usable = [(i, label, np.floor(256 * np.array(v))) for i, label, v in rows
              if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)]
    result = set()
    for anchor, label, vector in usable:
        if anchor % anchors:
            continue
        scored = sorted((-int(v @ vector), i, other) for i, other, v in usable if i != anchor)
        for best, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(i, -s) for s, i, other in scored if other != label and 50 * -best <= 100 * -s <= 95 * -best][:3]
            result |= {(anchor, positive, rank + 1, i, -best, s) for rank, (i, s) in enumerate(near)}
    return result


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equals_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(hn, "VECTOR_BLOCK", 150)
    monkeypatch.setattr(hn, "QUERY_BLOCK", 20)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 8))
    vectors = centres[draw.integers(0, 6, 400)] + spread * draw.normal(size=(400, 8))
    vectors[100:200] = vectors[100]  # many copies of one vector
    rows = [(i, int(draw.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(400, None, [1.0] * 8), (401, 1, None), (402, 1, [None] * 8), (403, 1, [float("nan")] * 8),
             (404, 2, [float("inf")] * 8), (405, 0, [0.0] * 8)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = hn.hard_negatives(frame, "vec_id % 5 = 0").collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == brute_force(rows, 5)


def test_empty_tables_and_lone_labels(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id = 0").count() == 0
    one = spark.createDataFrame([(0, 1, [1.0, 0.0], "x"), (0, 1, [1.0, 0.0], "x"), (1, 1, [0.5], "x")], SCHEMA)
    assert hn.hard_negatives(one, "vec_id = 0").count() == 0  # no other label


def test_feasible_ranges_hold_every_close_direction():
    draw = np.random.default_rng(1)
    a, b = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in draw.normal(size=(2, 5000, 5)))
    focus = np.argsort(-np.abs(a), axis=1)[:, :2]
    low, high = hn.feasible_ranges(a, focus, (a * b).sum(axis=1))
    at = np.take_along_axis(b, focus, 1)
    assert ((low <= at) & (at <= high)).all()
