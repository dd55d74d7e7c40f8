import pytest

from merchantlens.plans import campaigns, merchant_metrics, quality
from merchantlens.plans import reports_sql as sql
from merchantlens.sources import SCHEMAS, TABLES
from tests.oracle import assert_same_rows, duck

CASES = [
    (campaigns.comm_flags_by_merchant_month, sql.COMM_FLAGS_BY_MERCHANT_MONTH_SQL),
    (campaigns.campaign_funnel_daily, sql.CAMPAIGN_FUNNEL_DAILY_SQL),
    (quality.document_id_repair, sql.DOCUMENT_ID_REPAIR_SQL),
    (quality.list_coverage_counts, sql.LIST_COVERAGE_COUNTS_SQL),
    (quality.unregistered_documents, sql.UNREGISTERED_DOCUMENTS_SQL),
    (quality.product_overlap_matrix, sql.PRODUCT_OVERLAP_MATRIX_SQL),
    (quality.partner_reach_stats, sql.PARTNER_REACH_STATS_SQL),
    (quality.offer_intake_validation, sql.OFFER_INTAKE_VALIDATION_SQL),
    (merchant_metrics.panel_completeness_by_month, sql.PANEL_COMPLETENESS_BY_MONTH_SQL),
    (merchant_metrics.monthly_credit_volume, sql.MONTHLY_CREDIT_VOLUME_SQL),
    (merchant_metrics.loan_takers, sql.LOAN_TAKERS_SQL),
    (merchant_metrics.late_share_by_loan_age, sql.LATE_SHARE_BY_LOAN_AGE_SQL),
    (campaigns.campaign_uplift, sql.CAMPAIGN_UPLIFT_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, statement):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), statement, data_dir)


def test_column_profile_against_per_column_counts(spark, odd):
    got = {(r.table, r.column): r for r in quality.column_null_profile(spark, odd).collect()}
    con = duck(odd)
    for table, ddl in ((t, SCHEMAS[t]) for t in TABLES):
        n_rows, n_unique_rows = con.execute(
            f"SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) FROM {table}").fetchone()
        columns = [part.strip().split(" ")[0] for part in ddl.split(",") if not part.strip().startswith("element")]
        for column in con.execute(f"SELECT * FROM {table} LIMIT 0").fetch_df().columns:
            kind = con.execute(f"SELECT typeof({column}) FROM {table} LIMIT 1").fetchone()
            is_text = kind is not None and kind[0] == "VARCHAR"
            blank = f"count(*) FILTER (WHERE trim({column}) = '')" if is_text else "0"
            n_null, n_blank, n_distinct = con.execute(
                f"SELECT count(*) FILTER (WHERE {column} IS NULL), {blank}, count(DISTINCT {column}) FROM {table}"
            ).fetchone()
            row = got[(table, column)]
            assert (row.n_rows, row.n_null, row.n_blank, row.n_distinct, row.n_exact_repeats) == \
                (n_rows, n_null, n_blank, n_distinct, n_rows - n_unique_rows), (table, column)
        assert columns


def test_approx_active_merchants_within_five_percent(spark, sf001):
    approx = {r.month: r.approx_merchants for r in quality.active_merchants_approx(spark, sf001).collect()}
    exact = duck(sf001).execute("""
        SELECT date_trunc('month', v.reference_date)::DATE AS month,
               count(DISTINCT CASE WHEN length(t.document_number) < 14 THEN lpad(t.document_number, 14, '0')
                                   ELSE t.document_number END) AS n
        FROM terminal_volume v JOIN terminals t ON t.affiliation_code = v.terminal_code
        WHERE v.amount > 0 AND t.document_number IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(exact) == len(approx)
    for month, n in exact:
        assert abs(approx[month] - n) <= 0.05 * n, (month, approx[month], n)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_column_profile_matches_reference_sql(spark, request, folder):
    from merchantlens.plans import reports_sql

    data_dir = request.getfixturevalue(folder)
    assert_same_rows(quality.column_null_profile(spark, data_dir), reports_sql.COLUMN_NULL_PROFILE_SQL, data_dir)
