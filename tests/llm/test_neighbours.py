"""Nearest neighbours against the full similarity table."""

import math

import numpy as np

from merchantlens.llm.neighbours import cells_by_distance, nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_equals_full_search(spark):
    pick = np.random.default_rng(2)
    near = pick.normal(size=(5, 12))
    rows = [(int(i), (near[i % 5] + 0.05 * pick.normal(size=12)).astype("f4").tolist(), "x") for i in range(300)]
    rows += [(300 + i, pick.normal(size=12).astype("f4").tolist(), "x") for i in range(300)]
    rows += [(600 + i, rows[7][1], "x") for i in range(100)]  # one vector many times: ties
    good = dict((i, np.array(v, float)) for i, v, _ in rows)
    rows += [(900, None, "x"), (901, [0.0] * 12, "x"), (902, [math.nan] * 12, "x"), (903, [1.0, None] * 6, "x"), (904, [math.inf] * 12, "x"), (905, [1.0] * 5, "x"), (906, [], "x"), (None, [1.0] * 12, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in nearest(table, table.where("vec_id % 50 == 0"), centroids=6).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    ids = np.array(sorted(good))
    units = np.array([good[i] / np.linalg.norm(good[i]) for i in ids])
    assert set(got) == {int(i) for i in ids if i % 50 == 0}
    for query, found in got.items():
        scores = units @ units[query]
        order = sorted((i for i in ids if i != query), key=lambda i: (-round(scores[i], 12), i))[:5]
        assert [found[k][0] for k in range(1, 6)] == order
        assert np.allclose([found[k][1] for k in range(1, 6)], scores[order])


def test_few_and_no_rows(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0], "x"), (3, [1.0, 1.0], "x")], SCHEMA)
    assert [(r.query_id, r["rank"], r.vec_id) for r in nearest(two, two.where("vec_id = 0")).collect()] == [(0, 1, 3)]
    assert nearest(two.limit(0), two.limit(0)).count() == 0


def test_cells_come_in_order_of_summed_distance():
    a, b = np.array([3.0, 1.0, 2.0]), np.array([0.5, 4.0])
    sums = [a[i] ** 2 + b[j] ** 2 for i, j in cells_by_distance(a, b)]
    assert len(sums) == 6 and sums == sorted(sums)
