"""Learned columns beat the plain guess on held-out rows where there is something to learn, and fall back to it elsewhere."""

import numpy as np
import pandas as pd
import pytest

from merchantlens.operators.boosting import CLASS, NUMBER, holdout_errors, with_estimates
from merchantlens.plans import learned_terms, offers
from merchantlens.sources import Lake


@pytest.fixture(scope="module")
def loans(spark):
    """Made-up loans: class and term of bank "a" follow the sector (90 of them), bank "b" always gives 24, bank "c" shows nothing."""
    rng = np.random.default_rng(3)
    df = pd.DataFrame({"id": np.arange(4500), "sector": rng.integers(10, 100, 4500)})
    df["bank"] = np.where(df["id"] % 9 == 0, "b", np.where(df["id"] % 9 == 1, "c", "a"))
    df["size"] = rng.normal(size=len(df))
    df["kind"] = df["sector"] % 3
    df["term"] = np.where(df["bank"] == "b", 24, 6 + 12 * df["kind"])
    df["shown"] = (df["bank"] != "c") & (rng.random(len(df)) < 0.8)
    rows = spark.createDataFrame(df.astype({"sector": str})).selectExpr(
        "id", "bank", "IF(sector = '10', NULL, sector) AS sector", "IF(id % 50 = 0, NULL, size) AS size", "kind AS true_kind",
        "term AS true_term", "IF(shown, CAST(kind AS int), NULL) AS kind", "IF(shown, CAST(term AS int), NULL) AS term")
    return rows.checkpoint()


@pytest.mark.parametrize("label, kind", [("kind", CLASS), ("term", NUMBER)])
def test_trees_learn_what_the_guess_misses(loans, label, kind):
    got = with_estimates(loans, label, kind, "bank", ["id"], ["sector", "bank"], ["size"], 10)
    errors = holdout_errors(got, label, kind, "bank").toPandas().set_index("bank")
    assert errors.loc["a", "error"] < 0.2 * errors.loc["a", "guess_error"]
    pdf = got.toPandas()
    assert len(pdf) == 4500 and pdf.loc[pdf["bank"] == "c", f"{label}_estimate"].isna().all()
    hidden = pdf[pdf[label].isna() & (pdf["bank"] == "a")]
    assert (hidden[f"{label}_estimate"] == hidden[f"true_{label}"]).mean() > 0.8
    if label == "term":
        assert (pdf.loc[pdf["bank"] == "b", "term_estimate"] == 24).all()


def test_few_or_no_known_rows_give_the_guess(loans):
    one = loans.where("id = 2").selectExpr("id", "bank", "sector", "size", "7 AS term").unionByName(
        loans.where("id IN (3, 4)").selectExpr("id", "bank", "sector", "size", "CAST(NULL AS int) AS term"))
    got = with_estimates(one, "term", NUMBER, "bank", ["id"], ["sector"], ["size"], 10).toPandas()
    assert (got["term_estimate"] == 7).all() and not got["term_holdout"].any()
    assert with_estimates(one.where("id < 0"), "term", NUMBER, "bank", ["id"], ["sector"], ["size"], 10).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_loans_keep_known_values_and_get_the_others(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lake = Lake(spark, data_dir)
    loans = offers.enriched_gap_table_df(lake).toPandas()
    classes = learned_terms.impute_terms_learned(spark, data_dir).toPandas()
    assert len(classes) == (loans["term_months"].isna() | loans["implicit_rate"].isna()).sum()
    assert classes["term_class"].isin([0, 1, 2]).all() and classes["rate_class"].isin([0, 1, 2, 3]).all()

    terms = learned_terms.impute_terms_with_base_rate(spark, data_dir).toPandas()
    assert len(terms) == len(loans) and terms["term_predicted"].sum() == loans["term_months"].isna().sum()
    known = terms[~terms["term_predicted"]]
    assert sorted(known["term_months"]) == sorted(loans["term_months"].dropna())
    assert (terms["term_estimate"].notna() == terms["holdout"]).all() and not terms.loc[terms["term_predicted"], "holdout"].any()
    rates = loans["implicit_rate"].dropna()
    assert sorted(terms.loc[~terms["rate_predicted"], "rate_class"]) == sorted(np.searchsorted([0.035, 0.05, 0.065], rates))
    for bank, part in known[known["term_months"] <= 60].groupby("bank"):
        assert terms.loc[terms["bank"] == bank, ["term_months", "rate_class"]].notna().all(axis=None)
        held = part[part["holdout"]]
        if len(held) >= 50:
            usual = part.loc[~part["holdout"], "term_months"].median()
            assert (held["term_estimate"] - held["term_months"]).abs().mean() <= 1.25 * (usual - held["term_months"]).abs().mean()
