"""Hard negatives against brute force, on vectors made up for the test."""

import numpy as np
import pytest

from tidewater.llm import hard_negatives as h

ROWS = "id long, label int, vector array<double>, low string, windows int"


def brute_force(rows, positives=5, negatives=10):
    points = {i: (label, np.array(v)) for i, label, v in rows}
    out = []
    for a, (label, q) in points.items():
        if a % 10:
            continue
        ranked = sorted((-int(v @ q), i) for i, (_, v) in points.items() if i != a)
        for p, positive in [x for x in ranked if points[x[1]][0] == label][:positives]:
            fits = [(s, i) for s, i in ranked if points[i][0] != label and -30 * p <= -100 * s <= -90 * p][:negatives]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(out)


def run(spark, rows):
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], ROWS)
    return sorted(tuple(map(int, r)) for r in h.hard_negatives(df, "id % 10 = 0").collect())


def test_equals_brute_force_with_ties_copies_and_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(h, "BLOCK_ROWS", 40)
    monkeypatch.setattr(h, "CENTRES", 3)
    monkeypatch.setattr(h, "ANCHOR_ROWS", 9)
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(6, 5)) * 6
    vectors = np.floor(middles[rng.integers(0, 6, 300)] + rng.normal(size=(300, 5)) * 2)
    vectors[200:260] = vectors[200]
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    assert run(spark, rows) == brute_force(rows)


def test_rows_without_label_or_finite_vector_take_no_part(spark):
    rows = [(i, i % 2, [float(i % 7 + 1), 2.0]) for i in range(30)]
    odd = [
        (40, None, [1.0, 1.0]), (50, 1, None), (60, 1, [None, 1.0]), (61, 0, [float("nan"), 1.0]), (62, 0, [float("inf"), 1.0]),
        (None, 1, [1.0, 1.0]), rows[3], (20, 1, [1.0, 1.0]),
    ]
    assert run(spark, rows + odd) == brute_force(rows)
    assert run(spark, [*rows, (31, 1, [5.0]), (32, 0, [])]) == brute_force([*rows, (31, 1, [5.0, 0.0]), (32, 0, [0.0, 0.0])])


@pytest.mark.parametrize("rows", [[], [(10, 1, [1.0])], [(1, 1, [1.0]), (2, 2, [1.0])]])
def test_tables_without_pairs_give_no_rows(spark, rows):
    assert run(spark, rows) == []


def test_search_opens_few_leaves_of_well_separated_points():
    rng = np.random.default_rng(8)
    points = np.concatenate([rng.normal(size=(400, 6)) + 60 * np.eye(6)[k] for k in range(6)])
    order, nodes = h.cover_tree(h.augmented(points))
    assert sorted(order) == list(range(len(points)))
    for centre, radius, first, end, _, _ in nodes:
        inside = h.augmented(points)[order[int(first) : int(end)]]
        assert np.linalg.norm(inside - h.augmented(points)[order[int(centre)]], axis=1).max() <= radius + 1e-9
    seen = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, slice):
                seen.append(key.stop - key.start)
            return np.asarray(self)[key]

    block = (np.arange(len(points)), np.zeros(len(points), int), points[order].view(Watched), nodes)
    best = h.search(block, (np.array([-1]), np.array([0]), points[:1]), np.array([[-np.inf]]), np.array([[np.inf]]), 3, True)
    assert len(best.id) == 3 and sum(seen) < len(points) / 2
