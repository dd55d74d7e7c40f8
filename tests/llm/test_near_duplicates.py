"""SimHash groups against all pairs, on rows made up for the test."""

import itertools
import random

import numpy as np
import xxhash

from merchantlens.operators.components import connected_components
from merchantlens.llm.simhash import GrayIndex, fingerprint, keep_one_per_group, link_groups, near_duplicate_groups

SCHEMA = "doc_id long, text string, source string, print string"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance=3):
    group = list(range(len(prints)))
    for i, j in itertools.combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
            group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return group


def made_up_rows():
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdefgh", k=5))
    base = [word() for _ in range(400)]
    texts = [" ".join(base), " ".join(base), " ".join(base).upper()]
    texts += [" ".join(base[:i] + [word()] + base[i + 1:]) for i in (5, 90, 200, 380)]
    texts += [" ".join(word() for _ in range(60)) for _ in range(20)]
    texts += [None, "", " \t\n", "one", "one two", "Ünï cödé\vtext", "x " * 200_000]
    return [(i + 3, text, "s", "clashes") for i, text in enumerate(texts)]


def test_groups_equal_all_pairs(spark):
    rows = made_up_rows() + [(3, made_up_rows()[0][1], "s", "again"), (None, "one", "s", "no id")]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    prints = [plain_fingerprint(row[1]) for row in rows]
    groups = plain_groups(prints)
    lowest = {g: min((rows[i][0] for i in range(len(rows)) if groups[i] == g and rows[i][0] is not None), default=None) for g in groups}
    want = sorted((rows[i][0] or -1, f"{prints[i]:016x}", lowest[groups[i]]) for i in range(len(rows)))
    assert sorted((r.doc_id or -1, r.fingerprint, r.component_id) for r in got) == want


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    firsts = {r.component_id for r in near_duplicate_groups(docs).collect()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(firsts)


def test_different_texts_under_one_id_stay(spark):
    words = " ".join(f"word{n}" for n in range(60))
    rows = [(1, words, None, ""), (1, words.upper(), None, ""), (1, "quite another text", None, ""), (2, words, None, ""), (3, "quite another text", None, ""), (1, words, None, "")]
    for order in (rows, rows[::-1]):
        kept = keep_one_per_group(spark.createDataFrame(order, SCHEMA).repartition(3)).collect()
        assert len(kept) == 2 and {r.doc_id for r in kept} == {1} and {r.text.lower() for r in kept} == {words, "quite another text"}
        assert order is rows or [r.text for r in sorted(kept)] == first
        first = [r.text for r in sorted(kept)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(empty).count() == 0 and keep_one_per_group(empty).count() == 0


def test_index_spans_the_components_of_a_dense_group():
    pick = np.random.default_rng(3)
    flip = lambda value, most: int(value) ^ sum(1 << int(b) for b in pick.choice(64, pick.integers(1, most), replace=False))
    seeds = [int(v) for v in pick.integers(0, 1 << 63, 30)]
    prints = np.unique(np.array(seeds + [flip(s, 5) for s in seeds[:4] for _ in range(150)], np.uint64))
    values = prints.tolist()
    for a, b in (GrayIndex(prints).spanning_links(3), link_groups(np.zeros(len(prints), np.int64), prints, 3)):
        place = {v: i for i, v in enumerate(values)}
        group = list(range(len(values)))
        for x, y in zip(a.tolist(), b.tolist()):
            assert (x, y) and place[x] != place[y]
            low, high = sorted((group[place[x]], group[place[y]]))
            group = [low if g == high else g for g in group]
        assert group == plain_groups(values)


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def test_short_texts():
    assert fingerprint(None) == fingerprint(" ") == 0
    assert fingerprint("A b") == xxhash.xxh64_intdigest(b"a b", 42)
