"""Near-miss offers and the hold-out error of the similarity match, recomputed from the tables they rest on."""

import pytest

from merchantlens.plans import imputation, offers
from merchantlens.sources import Lake
from tests.test_imputation import brute_force


def rate_class(rate, cuts):
    return None if rate is None or rate != rate else sum(rate >= cut for cut in cuts)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_near_misses_by_hand(spark, request, folder):
    lake = Lake(spark, request.getfixturevalue(folder))
    loans = imputation.imputed_table(lake).toPandas()
    latest = offers.latest_offer_per_root_month(lake).toPandas().set_index(["root", "month"])
    want = {}
    for loan in loans[(loans.credit > 0) & (loans.credit <= 500_000)].itertuples():
        if (loan.root, loan.month) not in latest.index:
            continue
        offer = latest.loc[(loan.root, loan.month)]
        ours = rate_class(offer.interest_rate, (0.0349, 0.0499, 0.0649))
        theirs = rate_class(loan.rate_filled, (0.035, 0.05, 0.065))
        if offer.credit_limit >= loan.credit or offer.maximum_term >= loan.term_filled or (ours is not None and theirs is not None and ours < theirs):
            continue
        limit, rate = bool(offer.credit_limit >= 0.9 * loan.credit), ours is not None and ours == theirs
        if limit or rate:
            counts = want.setdefault(loan.bank, [0, 0, 0, 0.0])
            for i, value in enumerate((limit, rate, 1, loan.credit)):
                counts[i] += value
    got = imputation.near_miss_offers(spark, lake.source_dir).collect()
    assert {r.bank: [r.n_near_limit, r.n_same_rate_class, r.n_either, pytest.approx(r.credit_either)] for r in got} == want
    assert [(-r.n_either, r.bank) for r in got] == sorted((-r.n_either, r.bank) for r in got)


def test_holdout_error_by_hand(spark, sf001):
    """With every known loan hidden there is no donor; with none hidden there is nothing to compare."""
    known = offers.enriched_gap_table_df(Lake(spark, sf001)).where("term_months is not null and implicit_rate is not null")
    rows = {r.bank: r for r in imputation.impute_holdout_error(spark, sf001, holdout_percent=100).collect()}
    assert rows["all"].n_holdout == known.count() and rows["all"].n_term_filled == 0 and rows["all"].mean_abs_error_term is None
    part = {r.bank: r for r in imputation.impute_holdout_error(spark, sf001, holdout_percent=30).collect()}
    hidden = known.selectExpr("*", f"pmod(xxhash64(root, month, credit, bank, {imputation.SPLIT_SEED}), 100) < 30 AS hidden").where("hidden")
    rows = offers.enriched_gap_table_df(Lake(spark, sf001)).toPandas()
    marks = {(r.root, r.month, r.credit, r.bank) for r in hidden.collect()}
    rows["hidden"] = [(r.root, r.month, r.credit, r.bank) in marks and r.term_months == r.term_months and r.implicit_rate == r.implicit_rate
                      for r in rows.itertuples()]
    truth = rows.term_months.copy()
    rows.loc[rows.hidden, ["term_months", "implicit_rate"]] = None
    order = [i for _, group in rows.groupby("bank") for i in group.index]
    filled = brute_force(rows.drop(columns="hidden")).set_axis(order)
    errors = (filled.term_filled.astype(float) - truth)[rows.hidden].abs().dropna()
    assert part["all"].n_holdout == rows.hidden.sum() and part["all"].n_term_filled == len(errors) > 0
    assert part["all"].mean_abs_error_term == pytest.approx(errors.mean()) and part["all"].median_abs_error_term == pytest.approx(errors.median())
