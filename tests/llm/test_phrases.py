"""Collocations against counting every phrase, and the filters against plain counts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from merchantlens.llm import phrases


def every_phrase(docs, min_count, best):
    counts = defaultdict(Counter)
    for lang, text in docs:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        kept = []
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= min_count]
        inside = {q[i:j] for q in candidates for i in range(len(q)) for j in range(i + 1, len(q) + 1) if len(q[i:j]) < len(q) and f[q] >= f[q[i:j]]}
        for p in candidates:
            if p not in inside:
                score, _, l, r = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -f[p], " ".join(p).encode(), l, r))
        found |= {(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(kept)[:best], 1)}
    return found


def test_equals_counting_every_phrase(spark, monkeypatch):
    draw = random.Random(3)
    words = ["the", "of", "New", "York", "city", "Été", "a\x00b", "z", *"abcdefghij"]
    text = lambda: " ".join(draw.choice(words) + draw.choice(["", "", "", ",", "\n", " \t"]) for _ in range(60)) + " in new york city today"
    docs = [(draw.choice(["en", "fr", None]), text()) for _ in range(150)] + [("en", None), ("en", ""), ("de", "?!"), ("fr", "go on " * 40_000)]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "lang string, text string, block int").repartition(3)
    for words in (phrases.BLOCK_WORDS, 700):
        monkeypatch.setattr(phrases, "BLOCK_WORDS", words)
        monkeypatch.setattr(phrases, "RANGE_WORDS", words)
        for best in (2000, 7):
            got = phrases.collocations(frame, min_count=5, best=best).collect()
            assert len(got) == len(set(got)) and set(map(tuple, got)) == every_phrase(docs, 5, best)
    assert phrases.collocations(frame.limit(0)).count() == 0


def test_filters_lose_nothing():
    draw = np.random.default_rng(1)
    for bits, n in ((4, 9), (20, 1000), (34, 50_000), (62, 1), (62, 5000)):
        keys = np.unique(draw.integers(0, 1 << bits, n, dtype=np.uint64))
        order = phrases.Permutation(bits)
        assert (order.restore(order.mix(keys)) == keys).all() and len(np.unique(order.mix(keys))) == len(keys)
        counts = draw.choice([1, 2, 254, 255, 256, 1 << 40], len(keys))
        mixed = np.sort(order.mix(keys))
        found = phrases.CountingQuotientFilter.unpack(phrases.CountingQuotientFilter.pack(mixed, counts, bits))
        assert (found[0] == mixed).all() and (found[1] == counts).all()
