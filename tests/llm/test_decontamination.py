"""Benchmark hits against a search of every window at every place."""

from pyspark.sql import functions as F

from merchantlens.llm import decontamination as dc

ITEM = "the quick brown fox jumps over the lazy dog and then sleeps all day long"


def plain_hits(text, items):
    words, hit, found = dc.normalized_words(text), set(), set()
    for item_id, item in items:
        own = dc.normalized_words(item)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == own[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(item_id)
    return len(words), len(hit), sorted(found - {None})


def test_hits_equal_plain_search(spark):
    items = [("1", ITEM), ("2", "short item"), ("3", None), ("4", ""), (None, "nameless window"), ("5", ITEM), ("6", "Été à Paris, 2024!")]
    texts = [ITEM, ITEM.upper().replace(" ", ", "), "x " + " ".join(ITEM.split()[2:12]) + " y", " ".join(ITEM.split()[:9]), None, "", "!!",
             "a short-item b short  item", "a nameless window", "été à paris 2024", "the " * 50_000, "quick the brown"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    table = spark.createDataFrame(items, "item_id string, text string")
    for words_per_pass in (dc.WORDS_PER_PASS, 3):
        hits = dc.benchmark_hits(docs, table, words_per_pass=words_per_pass)
        assert hits.columns == [*docs.columns, "benchmark_hits"]
        rows = hits.select("doc_id", "benchmark_hits.*").select("doc_id", "n_words", dc.covered_words("starts", "ends").alias("n"), F.col("items").alias("found")).collect()
        assert {r.doc_id: (r.n_words, r.n, r.found) for r in rows} == {i: plain_hits(t, items) for i, t in enumerate(texts)}


def test_many_passes(spark):
    """A benchmark of fifty times the words that one pass takes."""
    items = [(str(n), " ".join(f"w{n}x{i}" for i in range(12))) for n in range(50)]
    docs = spark.createDataFrame([(n, f"so {items[n][1]} and {items[(n + 7) % 50][1]}" if n % 2 else "clean") for n in range(50)], "doc_id long, text string")
    hits = dc.benchmark_hits(docs, spark.createDataFrame(items, "item_id string, text string"), words_per_pass=12)
    got = {r.doc_id: r["items"] for r in hits.select("doc_id", "benchmark_hits.items").collect()}
    assert got == {n: sorted([str(n), str((n + 7) % 50)]) if n % 2 else [] for n in range(50)}


def test_clean_documents_stay(spark):
    docs = spark.createDataFrame([(1, "all new words"), (2, f"see {ITEM} there"), (3, None), (1, "all new words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert sorted(r.doc_id for r in dc.remove_contaminated(docs, items).collect()) == [1, 1, 3]
    assert dc.remove_contaminated(docs, items.limit(0)).count() == 4
    assert dc.remove_contaminated(docs.limit(0), items).count() == 0


def test_removed_spans_leave_the_rest():
    assert dc.remove_spans("One, two three! four", [1], [3]) == "One,  ! four"
    assert dc.remove_spans(None, [], []) is None and dc.remove_spans("as is", [], []) == "as is"
