"""Nearest donors against a search of all pairs."""

import random

import pytest

from merchantlens.plans import nearest_terms, offers
from merchantlens.sources import Lake

EQUAL = nearest_terms.EQUAL


def all_pairs(loans):
    """Estimate, filled term and filled rate of each loan, by comparing it with every other loan of its bank."""
    out = []
    for me, loan in enumerate(loans):
        bank = [(i, other) for i, other in enumerate(loans) if other["bank"] == loan["bank"]]
        years = [o["start_year"] for _, o in bank if o["start_year"] is not None]
        terms = [o["term_months"] for _, o in bank if o["term_months"] is not None]

        def alike(other, term=None):
            if loan["start_year"] is None or other["start_year"] is None:
                return -1
            points = sum(loan[c] is not None and loan[c] == other[c] for c in EQUAL)
            if loan["start_year"] != other["start_year"]:
                points -= abs(loan["start_year"] - other["start_year"]) / (2025 - min(years))
            if term is not None and term != other["term_months"]:
                points -= 2 * abs(term - other["term_months"]) / (max(terms) - min(terms))
            return round(points, 9)

        def nearest(donors, value, least, term=None):
            found = [(-alike(o, term), o["root"], o["month"], o["credit"], o[value]) for o in donors if alike(o, term) >= least]
            return min(found)[4] if found else None

        estimate = nearest([o for i, o in bank if i != me and o["term_months"] is not None], "term_months", 3)
        term = estimate if loan["term_months"] is None else loan["term_months"]
        rate = loan["implicit_rate"]
        if rate is None and term is not None:
            rate = nearest([o for _, o in bank if o["term_months"] is not None and o["implicit_rate"] is not None], "implicit_rate", 2, term)
        out.append((loan["root"], loan["month"], loan["bank"], loan["credit"], loan["term_months"], estimate, term, rate))
    return out


def listed(rows):
    return sorted(map(str, (tuple(r) for r in rows)))


COLUMNS = ["root", "month", "bank", "credit", "term_months", "term_estimate", "term_filled", "rate_filled"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_loans_match_all_pairs(spark, request, folder):
    source = request.getfixturevalue(folder)
    rows = [r.asDict() for r in offers.enriched_gap_table_df(Lake(spark, source)).collect()]
    got = nearest_terms.nearest_loan_terms(spark, source)
    assert got.columns == COLUMNS
    assert listed(got.collect()) == listed(all_pairs(rows))


def test_crowded_loans_match_all_pairs(spark):
    """Many near ties, copies, nulls and banks with a single year or term."""
    draw = random.Random(11)
    pick = lambda *values: draw.choice(values)
    rows = [(str(draw.randrange(40)), pick("2025-01", "2025-02"), pick("a", "a", "b", "c"), float(pick(1, 2, 3)), pick(None, 6, 12, 13, 48),
             pick(None, 0.01, 0.02, 0.03), pick(None, 2000, 2001, 2010, 2024), pick("x", "y", None), pick("s", "t"), pick(True, False)) for _ in range(500)]
    rows = [(*r[:4], 12, r[5], 2025, *r[7:]) if r[2] == "c" else r for r in rows]
    rows += rows[:60]
    names = ["root", "month", "bank", "credit", "term_months", "implicit_rate", "start_year", "cnae_main", "uf", "multi_partner"]
    schema = "root string, month string, bank string, credit double, term_months int, implicit_rate double, start_year int, cnae_main string, uf string, multi_partner boolean"
    got = nearest_terms.fill_from_nearest(spark.createDataFrame(rows, schema)).select(*COLUMNS).collect()
    assert listed(got) == listed(all_pairs([dict(zip(names, r)) for r in rows]))
    assert nearest_terms.fill_from_nearest(spark.createDataFrame([], schema)).count() == 0
