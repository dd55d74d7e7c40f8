"""Winner study table, trial arms, size density and term distribution, recomputed from their inputs."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from merchantlens.plans import growth, learned_terms, winner_credit
from merchantlens.sources import Lake
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_study_table_against_plain_queries(spark, request, folder):
    source = request.getfixturevalue(folder)
    got = winner_credit.winner_study_table(spark, source).toPandas().set_index("document").sort_index()
    winners = growth.winners_table(Lake(spark, source)).toPandas()
    con = duck(source)
    con.register("winners", winners)
    want = con.sql("""
        WITH repaired AS (
            SELECT lpad(document_number, 14, '0') AS document, true AS ra, false AS aa, false AS rb, false AS ab FROM terminals WHERE document_number IS NOT NULL
            UNION ALL
            SELECT lpad(document, 14, '0'), false, coalesce(acquirer_a_active_30d, false), acquirer_b_active_30d IS NOT NULL, coalesce(acquirer_b_active_30d, false)
            FROM merchant_months),
        flags AS (SELECT document, bool_or(ra OR aa) AS registered_a, bool_or(aa) AS active_a, bool_or(rb OR ab) AS registered_b, bool_or(ab) AS active_b
                  FROM repaired GROUP BY document),
        runs AS (SELECT document, arg_max(struct_pack(v := rating_value), (processed_at, run_id)).v AS rating,
                        arg_max(risk_group, (processed_at, run_id)) FILTER (risk_group IS NOT NULL) AS risk_group,
                        arg_max(trim(reasons_not_eligible), (processed_at, run_id)) FILTER (trim(reasons_not_eligible) <> '') AS reason
                 FROM policy_runs GROUP BY document),
        credit AS (SELECT document, coalesce(sum(working_capital_taken), 0) AS borrowed, count(is_over30) AS n_observed, count(*) FILTER (is_over30 = 1) AS n_late
                   FROM merchant_months WHERE reference_month BETWEEN '2024-12-01' AND '2025-11-01' GROUP BY document)
        SELECT document, winner, tpv_own AS first_tpv, coalesce(registered_a, false) AS registered_a, coalesce(active_a, false) AS active_a,
               coalesce(registered_b, false) AS registered_b, coalesce(active_b, false) AS active_b, rating, risk_group, reason, borrowed, n_observed, n_late
        FROM winners LEFT JOIN flags USING (document) LEFT JOIN runs USING (document) LEFT JOIN credit USING (document)
        JOIN merchant_months m USING (document) WHERE m.reference_month = '2025-01-01'
    """).df().set_index("document").sort_index()
    assert len(got) == len(winners) > 0 and list(got.columns) == list(want.columns)
    pd.testing.assert_frame_equal(got.astype(object).where(got.notna(), None), want.astype(object).where(want.notna(), None), check_dtype=False)


def test_trial_arms_are_balanced_and_repeat(spark, sf001):
    arms = winner_credit.winner_trial_arms(spark, sf001).toPandas()
    winners = growth.bands_table(Lake(spark, sf001)).where("scheme = 'decile' and winner").toPandas()
    assert sorted(zip(arms.document, arms.size_decile)) == sorted(zip(winners.document, winners.band))
    counts = arms.groupby(["size_decile", "arm"]).size().unstack(fill_value=0)
    assert set(counts.columns) == {"test", "control"} and (abs(counts["test"] - counts["control"]) <= 1).all()
    again = winner_credit.winner_trial_arms(spark, sf001).toPandas()
    assert dict(zip(arms.document, arms.arm)) == dict(zip(again.document, again.arm))
    other = winner_credit.winner_trial_arms(spark, sf001, seed=7).toPandas()
    assert dict(zip(arms.document, arms.arm)) != dict(zip(other.document, other.arm))


def test_density_overlap_equals_direct_sums(spark, sf001):
    lake = Lake(spark, sf001)
    sizes = (growth.cohort_table(lake).groupBy("document").agg(F.ln(F.avg("tpv_own")).alias("size"))
             .join(growth.winners_table(lake).select("document", "winner"), "document").toPandas())
    grid, density = np.linspace(sizes["size"].min(), sizes["size"].max(), growth.DENSITY_POINTS), []
    for _, own in sizes.groupby("winner")["size"]:
        x = own.to_numpy()
        width = 0.9 * min(x.std(ddof=1), np.subtract(*np.percentile(x, [75, 25])) / 1.34) * len(x) ** -0.2
        density.append(np.exp(-0.5 * ((grid[:, None] - x) / width) ** 2).sum(axis=1) / (len(x) * width * math.sqrt(2 * math.pi)))
    want = np.minimum(*density).sum() / np.maximum(*density).sum()
    assert growth.winner_size_density_overlap(spark, sf001).first().overlap == pytest.approx(want, abs=1e-6)


def test_term_distribution_counts_every_term(spark, sf001):
    got = learned_terms.imputed_term_distribution(spark, sf001).toPandas()
    rows = Lake(spark, sf001).load("impute_terms_with_base_rate").toPandas()
    assert set(zip(got.bank, got.bin_start)) == {(b, s) for b in set(rows.bank) for s in range(0, 60, 10)} and len(got) == 6 * rows.bank.nunique()
    for (bank, start), row in got.set_index(["bank", "bin_start"]).iterrows():
        own = rows[(rows.bank == bank) & rows.term_months.notna()]
        inside = (own.term_months >= start) & (own.term_months < start + 10 if start < 50 else own.term_months <= 60)
        known = own[inside & ~own.term_predicted]
        nearest = own.term_months.clip(0, 59) // 10 * 10 == start
        tested = known[known.holdout.astype(bool)]
        assert (row.n_known, row.n_predicted, row.n_holdout) == (len(known), (nearest & own.term_predicted).sum(), len(tested))
        if len(tested):
            assert row.holdout_error == pytest.approx(abs(tested.term_estimate - tested.term_months).mean())
    for share in ("share_known", "share_predicted"):
        assert all(total == pytest.approx(1) for total in got.groupby("bank")[share].sum(min_count=1).dropna())
