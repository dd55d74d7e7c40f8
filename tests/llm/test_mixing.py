"""Targets against step-by-step sharing, and how near the taken words come."""

import itertools
import random
from collections import defaultdict

import pytest

from merchantlens.llm.mixing import mix, repeat_by_mix


def shared_out(sizes):
    """Targets by sharing the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), float(sum(sizes.values()))
    while left > 1e-9:
        open_ = [s for s in names if target[s] < 3 * sizes[s] - 1e-9]
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - 3 * sizes[s]) for s in names)
        target = {s: min(t, 3.0 * sizes[s]) for s, t in target.items()}
    return target


def rows():
    made = [(i, "w " * (i * 37 % 90), "big") for i in range(900)]
    made += [(1000 + i, "same text here", "copies") for i in range(300)]
    made += [(2000 + i, "a b\tc\nd " * 5, "tiny") for i in range(3)] + [(3000 + i, "v " * (40 + i), None) for i in range(50)]
    return made + [(4000, None, "silent"), (4001, "", "silent"), (0, "", "big"), (5000, "x " * 3000, "big"), (None, "y y", "copies")]


def test_sources_meet_their_targets(spark):
    docs = spark.createDataFrame([r + (7,) for r in rows()], "doc_id long, text string, source string, copies int")
    got = mix(docs).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert len(got) == len(rows()) and target == pytest.approx(shared_out(sizes))
    for source in sizes:
        assert taken[source] == pytest.approx(target[source], rel=0.02, abs=60), source
    again = {(r.doc_id, r.source, r["size"]): r.copies for r in mix(docs).collect()}
    assert again == {(r.doc_id, r.source, r["size"]): r.copies for r in got}
    repeated = repeat_by_mix(docs)
    assert repeated.columns == docs.columns and repeated.count() == sum(r.copies for r in got)


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_small_sources_take_the_best_choice(spark):
    draw = random.Random(2)
    sizes = {f"s{n:02}": [draw.choice([1, 3, 10, 100, 1000]) for _ in range(n % 5 + 1)] for n in range(20)} | {"s20": [1000, 100, 10]}
    docs = [(100 * n + i, "w " * size, source) for n, (source, own) in enumerate(sizes.items()) for i, size in enumerate(own)]
    got = mix(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    assert len(got) == len(docs)
    for source, own in sizes.items():
        rows = [r for r in got if r.source == source]
        best = min(abs(sum(n * c for n, c in zip(own, copies)) - rows[0].target) for copies in itertools.product(range(4), repeat=len(own)))
        assert abs(sum(r["size"] * r.copies for r in rows) - rows[0].target) == pytest.approx(best, abs=1e-5), source
