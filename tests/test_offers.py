import pytest
from pyspark.sql import functions as F

from merchantlens.plans import offers as jobs
from merchantlens.plans import offers_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    (jobs.lane_compare_by_bank, sql.LANE_COMPARE_BY_BANK_SQL),
    (jobs.lane_compare_by_activity, sql.LANE_COMPARE_BY_ACTIVITY_SQL),
    (jobs.market_terms_by_bank_lane, sql.MARKET_TERMS_BY_BANK_LANE_SQL),
    (jobs.rating_by_bank_lane, sql.RATING_BY_BANK_LANE_SQL),
    (jobs.own_first_loan_terms, sql.OWN_FIRST_LOAN_TERMS_SQL),
    (jobs.own_first_loan_delinquency, sql.OWN_FIRST_LOAN_DELINQUENCY_SQL),
    (jobs.delinquency_by_bank_lane, sql.DELINQUENCY_BY_BANK_LANE_SQL),
    (jobs.offer_market_gap, sql.OFFER_MARKET_GAP_SQL),
    (jobs.offer_gap_by_turnover_source, sql.OFFER_GAP_BY_TURNOVER_SOURCE_SQL),
    (jobs.gap_monthly_summary, sql.GAP_MONTHLY_SUMMARY_SQL),
    (jobs.gap_histogram_by_bank, sql.GAP_HISTOGRAM_BY_BANK_SQL),
    (jobs.bank_terms_line_side, sql.BANK_TERMS_LINE_SIDE_SQL),
    (jobs.enriched_gap_table, sql.ENRICHED_GAP_TABLE_SQL),
    (jobs.campaign_target_list, sql.CAMPAIGN_TARGET_LIST_SQL),
    (jobs.latest_policy_per_document_month, sql.LATEST_POLICY_PER_DOCUMENT_MONTH_SQL),
    (jobs.no_offer_reasons_by_bank, sql.NO_OFFER_REASONS_BY_BANK_SQL),
    (jobs.top_rating_without_refusal, sql.TOP_RATING_WITHOUT_REFUSAL_SQL),
    (jobs.eligibility_backtest, sql.ELIGIBILITY_BACKTEST_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, statement):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), statement, data_dir)


def test_approx_median_rank_within_one_percent(spark, sf001):
    approx = {r.bank: (r.n, r.approx_median_gap_limit) for r in jobs.gap_median_approx_by_bank(spark, sf001).collect()}
    from merchantlens.sources import Lake
    gaps = jobs.gaps_with_bank(Lake(spark, sf001)).groupBy("bank").agg(F.sort_array(F.collect_list("gap_limit")).alias("v"))
    for row in gaps.collect():
        n, value = approx[row.bank]
        assert n == len(row.v)
        ranks = [i for i, x in enumerate(row.v) if x == value]
        assert ranks, "approximate median must be one of the values"
        middle = (n - 1) / 2
        assert min(abs(r - middle) for r in ranks) <= max(0.01 * n, 1.0)
