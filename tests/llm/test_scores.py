"""Held-out accuracy of the learned scores, and the matching behind them; toxic texts are made up for the test."""

import numpy as np

from merchantlens.llm import quality, toxicity
from merchantlens.llm.toxicity import TermMatcher, ToxicityModel


def edits(a, b):
    """Optimal string alignment distance."""
    d = {(i, 0): i for i in range(len(a) + 1)} | {(0, j): j for j in range(len(b) + 1)}
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
    return d[len(a), len(b)]


def test_matcher_finds_one_edit():
    terms = ["idiot", "idiom", "scum", "stupid"]
    matcher = TermMatcher({t: len(t) >= 5 for t in terms})
    pick = np.random.default_rng(0)
    words = set(terms) | {"idio", "idiots", "idoit", "stupd", "stupidd", "scun", "i", "sutpid", "xidiot", "1diot", "diot", "diiot", "tsupid", "dumb"}
    for term in terms:
        for _ in range(300):
            chars = list(term)
            at = int(pick.integers(0, len(chars)))
            letter = "abdimopstuz"[int(pick.integers(11))]
            words.add("".join([chars[:at] + chars[at + 1:], chars[:at] + [letter] + chars[at:], chars[:at] + [letter] + chars[at + 1:]][int(pick.integers(3))]))
    for word in words:
        near = {t for t in terms if edits(word, t) == 0 or len(t) >= 5 and edits(word, t) == 1}
        hit = matcher.match(word)
        assert (hit is not None) == bool(near), word
        assert hit is None or hit[0] in near and hit[1] == (word in terms)


def test_neighbour_words_leave_a_term_open_to_misspelling(spark):
    rows = [("you idiot", 1)] * 40 + [("you idiots", 1)] * 3 + [("you know the idiom", 0)] * 40 + [("you idiots", 0), ("you idioz", 0)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    assert model.ordinary == {"idiom", "idioz"}
    assert all(model.evidence(f"you {word}")[0] > 0 for word in ("idiot", "idoit", "idiott", "idiots"))
    assert model.evidence("you idiom")[0] == 0


def test_every_word_with_evidence_is_a_term(spark):
    words = [f"bad{i}" for i in range(1_200)]
    rows = [(" ".join(words), 1)] * 30 + [("fine", 0)] * 30
    assert toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label int")).weights.keys() == set(words)


def test_quotation_weighs_less_than_abuse():
    model = ToxicityModel({"idiot": 1.0}, frozenset(), TermMatcher({"idiot": True}))
    plain, quoted, said = (model.score(t) for t in ("you are an idiot and more", 'the "idiot" in this title', "he said idiot to them"))
    assert plain > 0.5 > max(quoted, said) and model.score(None) == model.score("") < 0.1


def test_toxicity_on_held_out_documents(spark, sf001):
    scored = toxicity.document_toxicity(spark, sf001)
    rows = scored.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert scored.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    toxic = rows["toxic"] == 1
    assert (rows["predicted"] == rows["toxic"]).mean() > max(0.9, 1 - toxic.mean()) and rows["score"][toxic].mean() > 3 * rows["score"][~toxic].mean()


def test_quality_on_held_out_documents(spark, sf001):
    rows = quality.document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert (rows["keep"] == (rows["quality"] == 1)).mean() > 0.95


def test_grades_stay_in_order():
    pick = np.random.default_rng(1)
    grades = pick.integers(0, 4, 400)
    rows = [(np.array([5, 9]), np.array([g + 0.3 * pick.normal(), 1.0])) for g in grades]
    model = quality.fit_ordinal(rows, grades)
    tails = model.tails(np.array([model.weights[b] @ v for b, v in rows]))
    assert (np.diff(model.thresholds) > 0).all() and (np.diff(tails, axis=1) <= 0).all()
    assert np.corrcoef(tails.sum(axis=1), grades)[0, 1] > 0.9


def test_models_without_labels(spark):
    none = spark.createDataFrame([], "text string, label int")
    assert toxicity.fit_toxicity(none).score("anything") < 0.5
    tails = quality.fit_quality(none).tails(np.array([0.0]))
    assert tails.shape == (1, 1)
    assert quality.features(None)[0].tolist() == quality.features(" ")[0].tolist()


def test_quotations_are_told_from_abuse():
    """Sentences made up for the test."""
    model = toxicity.ToxicityModel({"idiot": 1.0}, frozenset(), toxicity.TermMatcher({"idiot": True}))
    for text, quoted in {'"Hi there," you idiot, "and bye"': False, '"you idiot" was written there': True, "I said you are an idiot": False,
                         "the word idiot is old": True, "\u00abidiot\u00bb": True, 'an "open mark, idiot': False, "idiot": False}.items():
        assert model.evidence(text)[:2] == ((0.0, 1.0) if quoted else (1.0, 0.0)), text


def test_labels_decide_what_quoted_terms_count(spark):
    """Documents made up for the test: quoted terms are clean in one sample and toxic in the other."""
    for label in (0, 1):
        rows = [(f"they are so {w} today {n}", 1) for n in range(60) for w in ("grumlig", "zorpend")]
        rows += [(f'people wrote "{w}" on wall {n}', label) for n in range(20) for w in ("grumlig", "zorpend")] + [(f"people wrote on wall {n} they are so calm today", 0) for n in range(300)]
        model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
        assert (model.quoted >= 0.5) == bool(label), model.quoted
        assert (model.score('it says "grumlig" here') >= 0.5) == bool(label)
