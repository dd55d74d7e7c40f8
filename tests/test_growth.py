"""Growth regressions against a dense dummy-variable least-squares fit, and ranking against pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from merchantlens.operators.ranking import equal_count_buckets, exact_quantiles
from merchantlens.plans import growth
from tests.oracle import assert_same_rows


def _dummies(codes: pd.Series) -> np.ndarray:
    levels, idx = np.unique(codes.astype(str).to_numpy(), return_inverse=True)
    out = np.zeros((len(codes), len(levels)))
    out[np.arange(len(codes)), idx] = 1.0
    return out


def _dense_fit(pdf, y, xs, effects):
    """OLS with explicit dummy columns; returns slopes, residuals and the x columns made orthogonal to the effects."""
    d = np.hstack([_dummies(e) for e in effects])
    x = pdf[xs].to_numpy(float)
    full = np.hstack([x, d])
    coef, *_ = np.linalg.lstsq(full, pdf[y].to_numpy(float), rcond=None)
    resid = pdf[y].to_numpy(float) - full @ coef
    proj, *_ = np.linalg.lstsq(d, x, rcond=None)
    return coef[: len(xs)], resid, x - d @ proj


@pytest.fixture(scope="module")
def cohort(spark, sf001):
    return growth.cohort_table(growth.Lake(spark, sf001)).toPandas()


def test_growth_regression_matches_dense_dummies(spark, sf001, cohort):
    pdf = cohort.sort_values(["document", "month"]).reset_index(drop=True)
    month = pdf["month"].astype(str)
    b, resid, xt = _dense_fit(pdf, "log_quantity", ["log_ticket"],
                              [pdf["document"], month + pdf["municipality_code"], month + pdf["sector"]])
    row = growth.growth_fe_regression(spark, sf001).first()
    assert row.estimate == pytest.approx(b[0], rel=1e-7, abs=1e-9)
    assert row.n_obs == len(pdf)
    # cluster-robust variance by municipality with the stated small-sample factor
    scores = pd.Series(xt[:, 0] * resid).groupby(pdf["municipality_code"]).sum()
    g, n = len(scores), len(pdf)
    k = 1 + pdf.assign(m=month).groupby(["m", "sector"]).ngroups
    var = (scores ** 2).sum() / (xt[:, 0] @ xt[:, 0]) ** 2 * g / (g - 1) * (n - 1) / (n - k)
    assert row.std_error == pytest.approx(np.sqrt(var), rel=1e-6)
    fitted = growth.entity_fit_trace(spark, sf001, pdf["document"].iloc[0]).toPandas()
    mine = pdf[pdf["document"] == pdf["document"].iloc[0]]
    assert np.allclose(fitted.sort_values("month")["residual"].to_numpy(),
                       resid[mine.index.to_numpy()], atol=1e-7)


def test_winners_top_quartile_split(spark, sf001, cohort):
    b = growth.growth_fe_regression(spark, sf001).first().estimate
    eff = (cohort["log_quantity"] - b * cohort["log_ticket"]).groupby(cohort["document"]).mean()
    cut = np.percentile(eff.to_numpy(), 75)
    got = growth.winners_top_quartile(spark, sf001).toPandas().set_index("document")
    assert set(got.index) == set(eff.index)
    assert (got.loc[eff.index, "winner"].to_numpy() == (eff.to_numpy() >= cut)).all()


def test_cross_section_residuals_match_dense_dummies(spark, sf001):
    feats = growth.build_feature_panel(growth.Lake(spark, sf001)).toPandas()
    pdf = feats[(feats["month"].astype(str) == "2025-11-01") & feats["log_tpv"].notna() & feats["prev_log_tpv"].notna()
                & feats["municipality_code"].notna() & feats["sector"].notna()].reset_index(drop=True)
    _, resid, _ = _dense_fit(pdf, "log_tpv", ["prev_log_tpv"], [pdf["municipality_code"], pdf["sector"]])
    got = growth.monthly_cross_section_residuals(spark, sf001).toPandas().set_index("document")
    assert np.allclose(got.loc[pdf["document"], "residual"].to_numpy(), resid, atol=1e-7)


def test_absorbed_fit_on_synthetic_panel(spark):
    from merchantlens.operators.fixed_effects import fit_absorbed
    rng = np.random.default_rng(11)
    # made-up balanced panel: 240 entities x 6 periods, three attributes fixed per entity
    ents = pd.DataFrame({"e": np.arange(240), "m": rng.integers(0, 9, 240).astype(str),
                         "s": rng.integers(0, 5, 240).astype(str), "d": rng.integers(0, 4, 240).astype(str)})
    pdf = ents.merge(pd.DataFrame({"t": np.arange(6)}), how="cross")
    pdf["x1"] = rng.normal(size=len(pdf))
    pdf["x2"] = rng.normal(size=len(pdf)) + 0.3 * pdf["x1"]
    pdf["y"] = 1.5 * pdf["x1"] - 0.7 * pdf["x2"] + rng.normal(size=len(pdf)) + pdf["e"] % 7 * 0.1
    t = pdf["t"].astype(str)
    b, resid, _ = _dense_fit(pdf, "y", ["x1", "x2"], [pdf["e"], t + pdf["m"], t + pdf["s"], t + pdf["d"]])
    fit = fit_absorbed(spark.createDataFrame(pdf), "y", ["x1", "x2"], ["m", "s", "d"], entity="e", period="t")
    assert np.allclose(fit.estimates, b, atol=1e-8)
    rows = fit.rows.toPandas().sort_values(["e", "t"])
    want = pd.Series(resid, index=pd.MultiIndex.from_frame(pdf[["e", "t"]])).sort_index()
    assert np.allclose(rows["residual"].to_numpy(), want.to_numpy(), atol=1e-8)


def test_long_chain_of_towns_is_fitted_exactly(spark):
    """Each town shares one sector with the next, so effects pass along the whole chain (made-up values)."""
    from merchantlens.operators.fixed_effects import cell_fits
    towns = np.arange(2000)
    cells = pd.DataFrame({"month": 1, "town": np.repeat(towns, 2), "sector": np.column_stack([towns, towns + 1]).ravel()})
    rng = np.random.default_rng(5)
    cells["exact"] = rng.normal(size=2000)[cells["town"]] + rng.normal(size=2001)[cells["sector"]]
    cells["_n"] = rng.integers(1, 9, len(cells))
    cells["y"] = cells["exact"] * cells["_n"]
    got = cell_fits(spark.createDataFrame(cells.drop(columns="exact")), "month", ["town", "sector"], ["y"]).toPandas()
    both = cells.merge(got, on=["month", "town", "sector"], suffixes=("_sum", ""))
    assert len(both) == len(got) == len(cells) and np.allclose(both["y"], both["exact"], atol=1e-8)


def test_no_task_receives_all_cells_of_a_month(spark, monkeypatch):
    """Made-up cells of one month: each share of the equations comes from some of its towns."""
    from merchantlens.operators import fixed_effects
    rng = np.random.default_rng(6)
    cells = pd.DataFrame({"month": 1, "town": np.repeat(np.arange(400), 5), "sector": np.tile(np.arange(5), 400), "_n": 1,
                          "y": rng.normal(size=2000)})
    whole = fixed_effects._partial_system

    def watched(part, *args):
        assert len(part) < 1000
        return whole(part, *args)

    monkeypatch.setattr(fixed_effects, "_partial_system", watched)
    got = fixed_effects.cell_fits(spark.createDataFrame(cells), "month", ["town", "sector"], ["y"]).toPandas()
    want = (cells.groupby("town")["y"].transform("mean") + cells.groupby("sector")["y"].transform("mean") - cells["y"].mean())
    got = got.sort_values(["town", "sector"])["y"].to_numpy()
    assert np.allclose(got, want, atol=1e-9)


def test_one_attribute_and_missing_levels(spark):
    """Made-up rows: with one attribute the fit is its mean, and rows without a level drop out."""
    from merchantlens.operators.fixed_effects import residualize_cells
    rows = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), (None, 9.0)], "town string, y double")
    left = residualize_cells(rows, ["y"], ["town"], None)
    assert sorted(map(tuple, left.collect())) == [("a", -1.0), ("a", 1.0), ("b", 0.0)]


def test_size_deciles_are_equal_count_groups(spark, sf001, cohort):
    got = growth.winners_size_decile(spark, sf001).toPandas().set_index("document")
    sizes = cohort.groupby("document")["tpv_own"].mean().reset_index().sort_values(["tpv_own", "document"])
    expected = pd.Series(_ntile(len(sizes), 10), index=sizes["document"])
    assert (got.loc[expected.index, "decile"].to_numpy() == expected.to_numpy()).all()
    assert ((got["months_above"] == 11) == got["winner"]).all()


def _ntile(n, k):
    q, r = divmod(n, k)
    return np.concatenate([np.full(q + 1 if i < r else q, i + 1) for i in range(k)])


def test_winner_rules_from_dense_fits(spark, sf001, cohort):
    pdf = cohort.sort_values(["document", "month"]).reset_index(drop=True)
    month = pdf["month"].astype(str)
    effects = [pdf["document"], month + pdf["municipality_code"], month + pdf["sector"]]
    _, pdf["residual"], _ = _dense_fit(pdf, "log_quantity", ["log_ticket"], effects)
    median = pdf["residual"].median()
    clear = (pdf["residual"] - median).abs().groupby(pdf["document"]).min() > 1e-8  # rounding can't move these over the cut
    above = (pdf["residual"] >= median).groupby(pdf["document"]).sum()
    got = growth.winners_residual_median(spark, sf001).toPandas().set_index("document")
    assert set(got.index) == set(above.index)
    assert (got["months_above"][clear[clear].index] == above[clear]).all() and (got["winner"] == (got["months_above"] == 11)).all()

    last = pdf[pdf["month"].isin(sorted(pdf["month"].unique())[-3:])].groupby("document")["residual"].mean()
    got = growth.winners_quadrant(spark, sf001).toPandas().set_index("document")
    assert np.allclose(got["trailing_residual"], last[got.index], atol=1e-7) and abs(got["effect"].mean()) < 1e-9
    assert (got["winner"] == (got[["effect", "trailing_residual"]] >= 0).all(axis=1)).all()

    sizes = pdf.groupby("document")["tpv_own"].mean().reset_index().sort_values(["tpv_own", "document"])
    pdf["decile"] = pdf["document"].map(pd.Series(_ntile(len(sizes), 10), index=sizes["document"].to_numpy()))
    slopes = [f"x{d}" for d in range(1, 11)]
    for d, name in enumerate(slopes, 1):
        pdf[name] = pdf["log_ticket"].where(pdf["decile"] == d, 0.0)
    _, pdf["residual"], _ = _dense_fit(pdf, "log_quantity", slopes, effects)
    by_decile = pdf.groupby("decile")["residual"]
    spread = by_decile.transform("std")
    # a decile that the model fits exactly has only rounding errors, so nobody in it stands out
    z = (2 * (pdf["residual"] - by_decile.transform("mean")) / spread).where(spread > 1e-9, 0.0)
    got = growth.winners_decile_z(spark, sf001).toPandas().set_index("document")
    for column, flag, sign in (("n_high", z >= 1.28, 1), ("n_low", z <= -1.28, -1)):
        sure = ((z * sign - 1.28).abs() > 1e-6).groupby(pdf["document"]).all()
        assert sure.any()
        assert (got[column][sure[sure].index] == flag.groupby(pdf["document"]).sum()[sure]).all()
    assert (got["group"] == np.where(got["n_high"] >= 6, "winner", np.where(got["n_low"] >= 6, "loser", "other"))).all()


def test_winner_bands_by_first_month(spark, sf001, cohort):
    first = cohort[cohort["month"] == cohort["month"].min()].set_index("document")["tpv_own"]
    winner = growth.winners_top_quartile(spark, sf001).toPandas().set_index("document")["winner"]
    got = growth.winner_bands(spark, sf001).toPandas()
    cuts = {"decile": np.quantile(first, np.arange(1, 10) / 10), "commercial": [5e3, 2e4, 5e4, 1e5, 2.5e5, 5e5, 1e6]}
    assert set(got["scheme"]) == set(cuts)
    for scheme, part in got.groupby("scheme"):
        part = part.set_index("document")
        assert set(part.index) == set(first.index) and (part["winner"] == winner[part.index]).all()
        assert (part["first_tpv"] == first[part.index]).all()
        assert (part["band"] == 1 + np.searchsorted(cuts[scheme], first[part.index])).all()


def test_ranking_operators_against_pandas(spark):
    rng = np.random.default_rng(7)
    # made-up values with many ties and three groups of different sizes
    pdf = pd.DataFrame({"g": rng.choice(["a", "b", "c"], 503, p=[0.6, 0.3, 0.1]),
                        "v": rng.integers(0, 40, 503).astype(float), "id": np.arange(503)})
    df = spark.createDataFrame(pdf)
    q = exact_quantiles(df, "v", [0.0, 0.1, 0.5, 0.75, 1.0], keys=["g"]).toPandas()
    for _, r in q.iterrows():
        assert r["quantile"] == pytest.approx(np.percentile(pdf.loc[pdf.g == r["g"], "v"], r["prob"] * 100))
    b = equal_count_buckets(df, ["v", "id"], 10, keys=["g"]).toPandas()
    for g, part in pdf.groupby("g"):
        order = part.sort_values(["v", "id"])["id"].to_numpy()
        want = pd.Series(_ntile(len(order), 10), index=order)
        got = b[b.g == g].set_index("id")["bucket"]
        assert (got.loc[order].to_numpy() == want.to_numpy()).all()


def test_density_overlap_close_to_exact_kernel_sums(spark, sf001, cohort):
    got = growth.winner_size_density_overlap(spark, sf001).first()
    winners = growth.winners_top_quartile(spark, sf001).toPandas().set_index("document")["winner"]
    size = np.log(cohort.groupby("document")["tpv_own"].mean())
    groups = {flag: size[winners.loc[size.index] == flag].to_numpy() for flag in (True, False)}
    grid = np.linspace(size.min(), size.max(), 1000)

    def dens(x):
        iqr = np.subtract(*np.percentile(x, [75, 25]))
        h = 0.9 * min(x.std(ddof=1), iqr / 1.34) * len(x) ** -0.2
        return np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(1) / (len(x) * h * np.sqrt(2 * np.pi))

    dw, do = dens(groups[True]), dens(groups[False])
    assert got.n_winners == len(groups[True]) and got.n_others == len(groups[False])
    assert got.overlap == pytest.approx(np.minimum(dw, do).sum() / np.maximum(dw, do).sum(), abs=0.01)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["quantity_panel", "feature_panel", "growth_cohort"])
def test_panels_match_reference_sql(spark, request, folder, name):
    from merchantlens.plans import growth, growth_sql

    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(growth, name)(spark, data_dir), getattr(growth_sql, f"{name.upper()}_SQL"), data_dir)
