"""Similarity imputation against an all-pairs reference, and offer scores add up."""

import numpy as np
import pandas as pd
import pytest

from merchantlens.plans import imputation, offers
from merchantlens.sources import Lake

ATTRS = ["month", "multi_partner", "sector2", "uf", "tier"]


def _tier(x):
    return "automatic" if 0 < x <= 500_000 else ("specialised" if 500_000 < x <= 50_000_000 else None)


def _best(recipient, donors, score_fn, min_score):
    best = None
    for d in donors.itertuples(index=False):
        s = score_fn(recipient, d)
        if s < min_score:
            continue
        key = (-s, d.root, d.month, d.credit)
        if best is None or key < best[0]:
            best = (key, d)
    return None if best is None else best[1]


def _eq(a, b):
    return a is not None and b is not None and not (isinstance(a, float) and np.isnan(a)) and a == b


def brute_force(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.copy()
    rows["sector2"] = rows["cnae_main"].str[:2]
    rows["tier"] = rows["credit"].map(_tier)
    rows = rows.astype(object).where(rows.notna(), None)
    out = []
    for bank, part in rows.groupby("bank"):
        d1 = part[part.term_months.notna() & part.implicit_rate.notna()]
        d2 = part[part.implicit_rate.notna()]
        for r in part.itertuples(index=False):
            term, rate, ft, fr = r.term_months, r.implicit_rate, False, False
            if term is None and rate is None:
                d = _best(r, d1, lambda a, b: sum(_eq(getattr(a, c), getattr(b, c)) for c in ATTRS), 4)
                if d is not None:
                    term, rate, ft, fr = d.term_months, d.implicit_rate, True, True
            if rate is None and term is not None:
                t = term
                d = _best(r, d2, lambda a, b: 2 * _eq(t, b.term_months)
                          + sum(_eq(getattr(a, c), getattr(b, c)) for c in ATTRS), 5)
                if d is not None:
                    rate, fr = d.implicit_rate, True
            out.append((r.root, r.month, bank, r.credit, term, rate, ft, fr))
    return pd.DataFrame(out, columns=["root", "month", "bank", "credit", "term_filled", "rate_filled",
                                      "filled_term", "filled_rate"])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_similarity_matches_all_pairs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = offers.enriched_gap_table_df(Lake(spark, data_dir)).toPandas()
    want = brute_force(rows)
    got = imputation.impute_terms_by_similarity(spark, data_dir).toPandas()
    key = ["root", "month", "bank", "credit", "term_filled", "rate_filled", "filled_term", "filled_rate"]

    def norm(df):
        df = df[key].astype(object).where(df[key].notna(), None)
        return sorted(tuple("" if v is None else str(round(v, 9)) if isinstance(v, float) else str(v) for v in r)
                      for r in df.itertuples(index=False))

    assert norm(got) == norm(want)
    assert got["filled_term"].sum() + got["filled_rate"].sum() > 0


def test_offer_score_shares_sum_to_one(spark, sf001):
    got = imputation.offer_score(spark, sf001).toPandas()
    assert set(got["score"]) <= {0, 1, 2, 3}
    assert np.allclose(got.groupby("bank_group")["share"].sum(), 1.0)
