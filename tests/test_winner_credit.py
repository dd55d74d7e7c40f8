"""Winner credit reports recomputed with pandas from the published winners table."""

import math

import numpy as np
import pandas as pd
import pytest

from merchantlens.plans import growth, winner_credit
from merchantlens.sources import Lake


@pytest.fixture(scope="module")
def frames(spark, sf001):
    lake = Lake(spark, sf001)
    winners = growth.winners_table(lake).toPandas()
    runs = lake.read("policy_runs").toPandas().sort_values(["processed_at", "run_id"])
    return winners, runs


def test_rating_band_shares(spark, sf001, frames):
    winners, runs = frames
    last = runs.groupby("document").tail(1).set_index("document")["rating_value"]
    rating = winners["document"].map(last)
    band = np.select([rating.isna(), rating <= 2.5, rating <= 5, rating <= 7.5], [0, 1, 2, 3], 4)
    want = pd.crosstab(band, winners["winner"])
    got = winner_credit.rating_band_shares(spark, sf001).toPandas()
    for r in got.itertuples():
        n = int(want.loc[r.band, r.winner]) if r.band in want.index else 0
        assert r.n_documents == n
        assert r.pct == pytest.approx(100 * n / (winners["winner"] == r.winner).sum())


def test_risk_group_shares_sum_to_one(spark, sf001, frames):
    winners, runs = frames
    got = winner_credit.risk_group_distribution(spark, sf001).toPandas()
    sums = got.groupby("population")["share"].sum()
    assert set(sums.index) == {"all", "winners", "others"}
    assert np.allclose(sums.dropna(), 1.0)
    rg = runs[runs["risk_group"].notna()].groupby("document").tail(1).set_index("document")["risk_group"]
    all_counts = rg.value_counts()
    for r in got[got.population == "all"].itertuples():
        assert r.n_documents == all_counts.get(r.risk_group, 0)


def test_ztest_p_value_is_normal_cdf(spark, sf001):
    for r in winner_credit.rating_size_table_ztest(spark, sf001).collect():
        if r.z is None:
            assert r.p_value is None
            continue
        pooled = (r.late_winners * r.n_winners + r.late_others * r.n_others) / (r.n_winners + r.n_others)
        z = (r.late_winners - r.late_others) / math.sqrt(pooled * (1 - pooled) * (1 / r.n_winners + 1 / r.n_others))
        assert r.z == pytest.approx(z)
        assert r.p_value == pytest.approx(0.5 * math.erfc(-z / math.sqrt(2)))


def test_band_medians(spark, sf001):
    bands = growth.bands_table(Lake(spark, sf001)).toPandas()
    want = bands.groupby(["scheme", "band", "winner"])["first_tpv"].agg(["count", "median"])
    got = winner_credit.band_median_volume(spark, sf001).toPandas().set_index(["scheme", "band", "winner"])
    assert len(got) == len(want)
    assert (got.loc[want.index, "n_documents"].to_numpy() == want["count"].to_numpy()).all()
    assert np.allclose(got.loc[want.index, "median_first_tpv"].to_numpy(), want["median"].to_numpy())


def test_risk_groups_per_rating_and_size(spark, sf001, frames):
    winners, runs = frames
    rated = runs.groupby("document").tail(1).set_index("document")["rating_value"]
    group = runs[runs["risk_group"].notna()].groupby("document").tail(1).set_index("document")["risk_group"]
    bands = growth.bands_table(Lake(spark, sf001)).toPandas()
    first = bands[bands.scheme == "decile"].set_index("document")["first_tpv"]
    cells = {}
    for doc, winner in zip(winners["document"], winners["winner"]):
        rating, volume = rated.get(doc), first[doc]
        if rating is None or math.isnan(rating) or rating < 0:
            continue
        size = "small" if volume <= 15_000 else "medium" if volume < 100_000 else "large"
        cells.setdefault((min(math.ceil(rating), 10), size), ([], []))[0 if winner else 1].append(group.get(doc))
    want = {key: [x for side in sides for x in (len(side), *(100 * side.count(f"Grupo {g}") / len(side) for g in "ABCD"))]
            for key, sides in cells.items() if all(sides)}
    got = {tuple(r)[:2]: list(r)[2:] for r in winner_credit.rating_size_risk_groups(spark, sf001).collect()}
    assert got.keys() == want.keys() and got
    for key, row in want.items():
        assert got[key] == pytest.approx(row)


def test_cohort_kpis_from_monthly_rows(spark, sf001):
    bands = growth.bands_table(Lake(spark, sf001)).toPandas()
    bands = bands[bands.scheme == "decile"][["document", "band", "winner"]]
    mm = Lake(spark, sf001).read("merchant_months").toPandas().sort_values(["document", "reference_month"])
    mm["taken"] = mm["working_capital_taken"].fillna(0.0)
    before = mm.groupby("document")["taken"].shift()
    mm["taker"] = (before != 0) & (mm["taken"] / before - 1 > 0.1) & (mm["taken"] <= 50e6) & (mm["taken"] - before <= 5e6)
    year = mm[(mm["reference_month"] >= "2024-12-01") & (mm["reference_month"] < "2025-12-01")].merge(bands, on="document")
    for r in winner_credit.cohort_credit_kpis(spark, sf001).collect():
        rows = year[(year.band == r.band) & (year.winner == r.winner)]
        borrowers = rows[rows.taken > 0].document.nunique()
        assert r.n_documents == ((bands.band == r.band) & (bands.winner == r.winner)).sum()
        assert r.borrowed_12m == pytest.approx(rows.taken.sum())
        assert r.mean_borrowed_per_taker == (pytest.approx(rows.taken.sum() / borrowers) if borrowers else None)
        assert r.n_takers == rows[rows.taker].document.nunique()
        seen = rows[rows.is_over30.notna()]
        monthly = (seen.is_over30 == 1).groupby(seen.reference_month.dt.to_period("M")).mean()
        assert r.late_share_12m == (pytest.approx(monthly.mean()) if len(monthly) else None)
        assert r.late_share_last == (pytest.approx(monthly["2025-11"]) if "2025-11" in monthly.index.astype(str) else None)


def test_refusal_reasons_borrowing_and_activity(spark, sf001, frames):
    winners, runs = frames
    mm = Lake(spark, sf001).read("merchant_months").toPandas()
    borrowed = mm.groupby("document")["working_capital_taken"].sum()
    cohort = winners.assign(borrowed=winners["document"].map(borrowed).fillna(0.0))
    group = runs[runs["risk_group"].notna()].groupby("document").tail(1).set_index("document")["risk_group"]
    per_group = cohort.assign(g=cohort["document"].map(group).fillna("none")).groupby(["g", "winner"])["borrowed"].agg(["size", "sum"])
    for r in winner_credit.borrowed_by_risk_group(spark, sf001).collect():
        n, total = per_group.loc[(r.risk_group, r.winner)]
        assert (r.n_documents, r.borrowed_millions) == (n, pytest.approx(total / 1e6))

    told = runs[runs["reasons_not_eligible"].fillna("").str.strip() != ""].groupby("document").tail(1)
    reason = told.set_index("document")["reasons_not_eligible"].str.strip()
    refused = cohort.assign(reason=cohort["document"].map(reason)).dropna(subset=["reason"])
    for r in winner_credit.refusal_reason_table(spark, sf001).collect():
        side = refused[refused.winner == (r.population == "winners")]
        rows = side[side.reason == r.reason]
        assert (r.n_documents, r.borrowed) == (len(rows), pytest.approx(rows.borrowed.sum()))
        assert r.pct == pytest.approx(100 * len(rows) / len(side))

    active = set(mm[(mm.reference_month.dt.strftime("%Y-%m") == "2025-11") & mm.acquirer_a_active_30d].document)
    for r in winner_credit.winner_active_share(spark, sf001).collect():
        side = winners[winners.winner == r.winner].document
        assert (r.n_documents, r.n_active) == (len(side), side.isin(active).sum())
