"""Ranked search against scoring every pair."""

import math
import random
import re
from collections import Counter

from merchantlens.llm import ranked_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in TERM.findall(text or "")]


def all_pairs(docs, queries, best):
    held = [(d, terms(t)) for d, t in docs]
    held = [(d, len(t), Counter(t)) for d, t in held if t]
    n_docs, total = len(held), sum(n for _, n, _ in held)
    found = set()
    for item_id, text in set(queries):
        wanted, scores = Counter(terms(text)), []
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, _, c in held) + 1))) for t in wanted}
        for doc_id, n, counts in held:
            m = 25 + 75 * n * n_docs // total
            score = sum(k * weight[t] * (1000000000 * counts[t] // (1000 * counts[t] + 8 * m)) for t, k in wanted.items())
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)}
    return found


def test_equals_scoring_every_pair(spark, monkeypatch):
    draw = random.Random(5)
    words = [f"w{n}" for n in range(300)] + ["Été", "x-y", "A1"]
    text = lambda n: " ".join(words[min(int(draw.expovariate(0.02)), len(words) - 1)] for _ in range(n))
    docs = [(i, text(draw.randrange(1, 60))) for i in range(700)]
    docs += [(1000 + i, docs[3][1]) for i in range(40)] + [(2000, None), (2001, ""), (2002, "?!"), (None, text(9)), (2003, "w1 " * 50_000), (0, docs[5][1])]
    queries = [(i, text(draw.randrange(1, 30))) for i in range(33)] + [(50, None), (51, ""), (52, docs[3][1]), (52, docs[3][1]), (None, "w2 w3"), (53, "absent")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    table = spark.createDataFrame(queries, "item_id long, text string")
    for cells, words_per_pass in ((search.TREE_CELLS, search.WORDS_PER_PASS), (5000, 150)):
        monkeypatch.setattr(search, "TREE_CELLS", cells)
        monkeypatch.setattr(search, "WORDS_PER_PASS", words_per_pass)
        got = search.best_documents(frame, table, 7).collect()
        assert len(got) == len(set(got)) and set(map(tuple, got)) == all_pairs(docs, queries, 7)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.best_documents(docs.limit(0), items).count() == 0
    assert search.best_documents(docs, items.limit(0)).count() == 0
    assert search.best_documents(docs, items).count() == 1
