"""Toxicity of whole texts from a learned lexicon, matched with spelling errors and read in context.

Terms that mark labelled toxic documents form a trie.  A Levenshtein automaton
for one edit runs over the trie, so one pass over a word finds every term it is
or misspells.  The text around a match tells abuse from quotation, and a small
logistic model turns a document's matches into a probability.  What a quoted match
still counts is learned with it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from merchantlens.llm.common import read_table
from merchantlens.llm.samples import held_out, labelled_sample
from merchantlens.session import materialize

# Labelled documents from which the lexicon and the weights are learned.
TRAINING_ROWS = 50_000
# Natural logarithm of how unlikely a term's share of toxic documents must be by chance.
TERM_EVIDENCE = 16.0
# Shorter terms are only matched exactly.
FUZZY_LENGTH = 5
# Words before a match in which a noun like "word" tells that it is only mentioned.
CONTEXT_WORDS = 3
# Verbs that report the word right after them.
_REPORTING = frozenset("said says wrote quoted quote called reported dit sagte dijo".split())
# Part of a match's weight that stays if it is misspelled.
MISSPELLED = 0.8
# Part that stays if it is quoted or mentioned, unless the labels say otherwise, and the parts that are tried.
QUOTED, QUOTED_PARTS = 0.2, (0.0, 0.1, 0.2, 0.35, 0.5, 0.75, 1.0)
# Loss in which a part may be better than ``QUOTED`` by chance.
QUOTED_EVIDENCE = 2.0

_WORD = re.compile(r"[^\W_]+")
# Quotations inside one line, by pairs of marks.
_QUOTATIONS = re.compile('"[^"\\n]*"|\u201c[^\u201d\\n]*\u201d|\u201e[^\u201c\u201d\\n]*[\u201c\u201d]|\u00ab[^\u00bb\\n]*\u00bb')
# Nouns for someone's wording.
_MENTIONS = frozenset("word words term phrase insult mot terme insulte wort begriff ausdruck palabra t\u00e9rmino insulto".split())


class _State(dict):
    """A state of the automaton on the trie; its outgoing edges are worked out when first taken."""

    __slots__ = ("matcher", "places", "terms")

    def __init__(self, matcher: TermMatcher, places: frozenset):
        super().__init__()
        self.matcher, self.places = matcher, places
        # exact terms before misspelled ones
        ends = ((edits, matcher.nodes[node][""]) for node, edits, then in places if not then and "" in matcher.nodes[node])
        self.terms = min(((edits, term) for edits, term in ends if not edits or term in matcher.fuzzy), default=None)

    def __missing__(self, char: str) -> _State | None:
        self[char] = state = self.matcher.after(self.places, char)
        return state


class TermMatcher:
    """Finds the term that a word is or misspells by one edit: a wrong, missing, extra or swapped letter.

    A place is (trie node, edits so far, letter still owed by a swap).
    """

    def __init__(self, terms: dict[str, bool]):
        """``terms``: whether misspellings of each term count."""
        self.nodes: list[dict] = [{}]
        self.loose = [False]  # whether a term below the node may be misspelled
        self.states: dict[frozenset, _State] = {}
        for term, fuzzy in terms.items():
            node = 0
            for char in term:
                if char not in self.nodes[node]:
                    self.nodes[node][char] = len(self.nodes)
                    self.nodes.append({})
                    self.loose.append(False)
                node = self.nodes[node][char]
                self.loose[node] |= fuzzy
            self.loose[0] |= fuzzy
            self.nodes[node][""] = term
        self.fuzzy = {term for term, fuzzy in terms.items() if fuzzy}
        self.start = _State(self, frozenset([(0, 0, "")]))

    def __reduce__(self):
        return TermMatcher, ({term: term in self.fuzzy for node in self.nodes if (term := node.get("")) is not None},)

    def after(self, places: frozenset, char: str) -> _State | None:
        """The state after reading ``char``; None if no term can follow."""
        reached = set()
        for node, edits, owed in places:
            if owed:
                if char == owed:
                    reached.add((node, edits, ""))
                continue
            children = self.nodes[node]
            if char in children:
                reached.add((children[char], edits, ""))
            if edits == 0 and self.loose[node]:
                reached.add((node, 1, ""))  # extra letter
                for letter, child in children.items():
                    if letter and self.loose[child]:
                        reached.add((child, 1, ""))  # wrong letter
                        if char in self.nodes[child]:
                            reached.add((self.nodes[child][char], 1, ""))  # missing letter
                            reached.add((self.nodes[child][char], 1, letter))  # swapped letters
        if not reached:
            return None
        key = frozenset(reached)
        if key not in self.states:
            self.states[key] = _State(self, key)
        return self.states[key]

    def match(self, word: str) -> tuple[str, bool] | None:
        """The term and whether it is spelled right."""
        state = self.start
        for char in word:
            state = state[char]
            if state is None:
                return None
        if state.terms:
            edits, term = state.terms
            return term, not edits
        # the last letter may be missing
        for node, edits, owed in state.places:
            if not edits and not owed:
                for letter, child in self.nodes[node].items():
                    if letter and self.nodes[child].get("") in self.fuzzy:
                        return self.nodes[child][""], False
        return None


@dataclass
class ToxicityModel:
    """Lexicon weights, ordinary words that look like misspelled terms, and the logistic weights."""

    weights: dict[str, float]
    ordinary: frozenset[str]
    matcher: TermMatcher
    logit: np.ndarray = field(default_factory=lambda: np.array([-4.0, 8.0, 0.0]))
    quoted: float = QUOTED

    def evidence(self, text: str) -> tuple[float, float, int]:
        """Summed weights of the matches that speak for the text and of the quoted ones, and the number of words."""
        lower = text.lower()
        words = _WORD.findall(lower)
        found = {}
        match = self.matcher.match
        for word in set(words):
            if (hit := match(word)) and word not in self.ordinary:
                found[word] = self.weights[hit[0]] * (1 if hit[1] else MISSPELLED)
        if not found:
            return 0.0, 0.0, len(words)
        quotations = [m.span() for m in _QUOTATIONS.finditer(lower)]
        sums, passed = [0.0, 0.0], 0
        for at, word in enumerate(_WORD.finditer(lower)):
            if word[0] in found:
                while passed < len(quotations) and quotations[passed][1] <= word.start():
                    passed += 1
                inside = passed < len(quotations) and quotations[passed][0] < word.start()
                before = words[max(0, at - CONTEXT_WORDS):at]
                sums[inside or not _MENTIONS.isdisjoint(before) or not _REPORTING.isdisjoint(before[-1:])] += found[word[0]]
        return *sums, len(words)

    def features(self, text: str | None) -> tuple[float, float, float]:
        own, quoted, words = self.evidence(text or "")
        return 1.0, math.log1p(own + self.quoted * quoted), math.log1p(words) / 10

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        return 1 / (1 + math.exp(-float(np.dot(self.logit, self.features(text)))))


def _word_counts(sample: DataFrame) -> DataFrame:
    """Toxic and clean documents per word, summed in each task first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                seen[1 if label == 1 else 0].update(set(_WORD.findall(text.as_py().lower())))
            if len(seen[0]) + len(seen[1]) > 500_000:
                yield rows(seen)
                seen = Counter(), Counter()
        yield rows(seen)

    def rows(seen: tuple[Counter, Counter]) -> pa.RecordBatch:
        words = list(seen[0] | seen[1])
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([seen[1][w] for w in words], pa.int64()),
                                           pa.array([seen[0][w] for w in words], pa.int64())], names=["word", "toxic", "clean"])

    return (sample.mapInArrow(count, "word string, toxic long, clean long").groupBy("word")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learn the lexicon and the weights from ``text`` and ``label`` (1 toxic) rows of bounded number.

    A word is a term if toxic documents hold it far more often than chance allows;
    the number of rows bounds the number of terms.
    Ordinary words one edit from a term are remembered, so they don't count as its
    misspellings.  Without toxic rows the lexicon is empty.
    """
    sizes = sample.agg(F.count("*"), F.coalesce(F.sum(F.when(F.col("label") == 1, 1)), F.lit(0))).first()
    share = max(sizes[1], 1) / max(sizes[0], 1)
    counts = materialize(_word_counts(sample), "word-counts")
    total = F.col("toxic") + F.col("clean")
    part = F.col("toxic") / total
    # log-likelihood ratio of the word's own share of toxic documents against the overall share
    evidence = (F.col("toxic") * F.log(part / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - part) / (1 - share + 1e-12))).otherwise(0.0))
    terms = (counts.where((F.col("toxic") > 2) & (part > max(0.7, share)) & (F.length("word") > 2)).withColumn("evidence", evidence)
             .where(F.col("evidence") * 2 > TERM_EVIDENCE).orderBy(F.desc("evidence"), "word").collect())
    weights = {row["word"]: row["toxic"] / (row["toxic"] + row["clean"]) for row in terms}
    matcher = TermMatcher({term: len(term) >= FUZZY_LENGTH for term in weights})
    model = ToxicityModel(weights, _ordinary_neighbours(counts.where(part <= max(0.5, share)), matcher), matcher)
    return _fit_weights(model, sample) if 0 < sizes[1] < sizes[0] else model


def _ordinary_neighbours(counts: DataFrame, matcher: TermMatcher) -> frozenset[str]:
    """Words that look like a misspelled term, of those that toxic documents don't prefer."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [w for w in batch.column("word").to_pylist() if (hit := matcher.match(w)) and not hit[1]]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["word"])

    return frozenset(row["word"] for row in counts.select("word").mapInArrow(look, "word string").collect())


def _fit_weights(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit the logistic weights, and the part of quoted matches if the labels tell, on the sample's few features."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([model.evidence(text.as_py()) for text in batch.column("text")], float).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([*(pa.array(rows[:, i]) for i in range(3)), pa.array(np.array(batch.column("label").to_pylist()) == 1)],
                                             names=["own", "quoted", "words", "toxic"])

    rows = sample.mapInArrow(measure, "own double, quoted double, words double, toxic boolean").toPandas()
    toxic = rows["toxic"].to_numpy(float)
    fits = {part: _logistic(np.column_stack([np.ones(len(rows)), np.log1p(rows["own"] + part * rows["quoted"]), np.log1p(rows["words"]) / 10]), toxic)
            for part in (QUOTED_PARTS if rows["quoted"].any() else (QUOTED,))}
    best = min(fits, key=lambda part: fits[part][1] + QUOTED_EVIDENCE * (part != QUOTED))
    model.quoted, model.logit = best, fits[best][0]
    return model


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 25, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights of a logistic model by Newton steps, and its summed loss."""
    weights = np.zeros(x.shape[1])
    chance = lambda: 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
    for _ in range(rounds):
        p = chance()
        curve = x.T @ (x * (p * (1 - p) / len(y))[:, None]) + penalty * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, x.T @ (y - p) / len(y) - penalty * weights)
    p = chance()
    return weights, -float(np.log(np.where(y == 1, p, 1 - p)).sum())


def toxicity_score(model: ToxicityModel, text):
    """Column of toxicity probabilities of a text column; null and empty texts get the score of no match."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity probability of every document, learned from the labels of those that aren't held out."""
    docs = read_table(spark, sf_dir, "documents")
    sample = materialize(labelled_sample(docs, read_table(spark, sf_dir, "labels"), "toxic", TRAINING_ROWS), "toxicity-sample")
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity_score(fit_toxicity(sample), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
