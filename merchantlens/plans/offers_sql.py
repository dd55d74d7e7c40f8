"""Reference SQL (DuckDB dialect) for the offer and market-loan reports, over views named like the inputs."""

from merchantlens.plans.competition_sql import PRINCIPAL_BANK_SQL


def _lane(x: str) -> str:
    return (f"CASE WHEN {x} > 0 AND {x} <= 500000 THEN 'automatic' "
            f"WHEN {x} > 500000 AND {x} <= 50000000 THEN 'specialised' END")


def _rating(c: str) -> str:
    head = f"trim(split_part({c}, ':', 1))"
    return f"CASE WHEN contains({c}, ':') AND {head} <> '' THEN TRY_CAST({head} AS DOUBLE) END"


_BASE = f"""
pb AS ({PRINCIPAL_BANK_SQL}),
apb AS (SELECT *, substr(document, 1, 8) AS root FROM pb WHERE trailing_3m > 0),
ml AS (
  SELECT *, CASE WHEN length(root_document_number) < 8 THEN lpad(root_document_number, 8, '0')
                 ELSE root_document_number END AS root,
         date_trunc('month', reference_date)::DATE AS month, {_lane('credit')} AS lane
  FROM market_loans),
own AS (
  SELECT *, date_trunc('month', disbursed_at)::DATE AS month, {_lane('credit_amount')} AS lane
  FROM (SELECT DISTINCT * FROM credit_offers) WHERE disbursed_at IS NOT NULL),
offer_last AS (
  SELECT * FROM (
    SELECT substr(customer_document, 1, 8) AS root, date_trunc('month', uploaded_at)::DATE AS month, offer_id,
           credit_limit, interest_rate, maximum_term,
           row_number() OVER (PARTITION BY substr(customer_document, 1, 8), date_trunc('month', uploaded_at)
                              ORDER BY uploaded_at DESC, offer_id DESC) AS rn
    FROM credit_offers
    WHERE customer_document_type = 'CNPJ' AND substr(customer_document, 9, 4) = '0001') WHERE rn = 1),
gap AS (
  SELECT ml.root, ml.month, o.offer_id, ml.credit, o.credit_limit, o.credit_limit - ml.credit AS gap_limit,
         CAST(o.maximum_term - ml.term_months AS INTEGER) AS gap_term, o.interest_rate - ml.implicit_rate AS gap_rate,
         ml.lane
  FROM ml JOIN offer_last o USING (root, month)
  WHERE ml.month BETWEEN DATE '2024-01-01' AND DATE '2025-11-01'),
root_rating AS (
  SELECT root, month, {_rating('credit_rating')} AS rating FROM (
    SELECT substr(document, 1, 8) AS root, date_trunc('month', processed_at)::DATE AS month, credit_rating,
           row_number() OVER (PARTITION BY substr(document, 1, 8), date_trunc('month', processed_at)
                              ORDER BY processed_at DESC, run_id DESC) AS rn
    FROM policy_runs) WHERE rn = 1),
grid AS (SELECT b.bank, l.lane FROM (SELECT DISTINCT bank FROM apb) b,
                                    (VALUES ('automatic'), ('specialised')) AS l(lane))
"""

_IN_RANGE = "BETWEEN DATE '2024-01-01' AND DATE '2025-11-01'"

LANE_COMPARE_BY_BANK_SQL = f"""
WITH {_BASE},
o AS (SELECT apb.bank, own.lane, sum(own.credit_amount) AS own_amount, count(*) AS own_n
      FROM own JOIN apb ON apb.document = own.customer_document AND apb.month = own.month
      WHERE own.lane IS NOT NULL AND own.month {_IN_RANGE} GROUP BY ALL),
m AS (SELECT apb.bank, ml.lane, sum(ml.credit) AS market_amount, count(*) AS market_n
      FROM ml JOIN apb USING (root, month) WHERE ml.lane IS NOT NULL AND ml.month {_IN_RANGE} GROUP BY ALL)
SELECT grid.bank, grid.lane, coalesce(own_amount, 0) AS own_amount, coalesce(own_n, 0) AS own_n,
       coalesce(market_amount, 0) AS market_amount, coalesce(market_n, 0) AS market_n
FROM grid LEFT JOIN o USING (bank, lane) LEFT JOIN m USING (bank, lane)
"""

LANE_COMPARE_BY_ACTIVITY_SQL = f"""
WITH {_BASE},
f AS (SELECT *, coalesce(acquirer_a_active_30d, false) AS a, coalesce(acquirer_b_active_30d, false) AS b FROM apb),
o AS (SELECT f.bank, own.lane, f.a, f.b, sum(own.credit_amount) AS own_amount, count(*) AS own_n
      FROM own JOIN f ON f.document = own.customer_document AND f.month = own.month
      WHERE own.lane IS NOT NULL AND own.month {_IN_RANGE} GROUP BY ALL),
m AS (SELECT f.bank, ml.lane, f.a, f.b, sum(ml.credit) AS market_amount, count(*) AS market_n
      FROM ml JOIN f USING (root, month) WHERE ml.lane IS NOT NULL AND ml.month {_IN_RANGE} GROUP BY ALL)
SELECT coalesce(o.bank, m.bank) AS bank, coalesce(o.lane, m.lane) AS lane,
       coalesce(o.a, m.a) AS acquirer_a_active_30d, coalesce(o.b, m.b) AS acquirer_b_active_30d,
       coalesce(own_amount, 0) AS own_amount, coalesce(own_n, 0) AS own_n,
       coalesce(market_amount, 0) AS market_amount, coalesce(market_n, 0) AS market_n
FROM o FULL OUTER JOIN m ON o.bank = m.bank AND o.lane = m.lane AND o.a = m.a AND o.b = m.b
"""

_RATED_LOANS = f"""
rl AS (SELECT ml.*, apb.bank, rr.rating FROM ml JOIN apb USING (root, month)
       LEFT JOIN root_rating rr USING (root, month)
       WHERE ml.lane IS NOT NULL AND ml.month {_IN_RANGE})
"""

MARKET_TERMS_BY_BANK_LANE_SQL = f"""
WITH {_BASE}, {_RATED_LOANS},
s AS (SELECT bank, lane, count(*) AS n_loans, sum(credit) AS total_credit, avg(credit) AS mean_credit,
             quantile_cont(credit, 0.5) AS median_credit, avg(implicit_rate) AS mean_rate,
             quantile_cont(implicit_rate, 0.5) AS median_rate, avg(term_months) AS mean_term,
             quantile_cont(term_months, 0.5) AS median_term, avg(rating) AS mean_rating
      FROM rl GROUP BY ALL)
SELECT grid.bank, grid.lane, coalesce(n_loans, 0) AS n_loans, coalesce(total_credit, 0) AS total_credit,
       mean_credit, median_credit, mean_rate, median_rate, mean_term, median_term, mean_rating
FROM grid LEFT JOIN s USING (bank, lane)
"""

RATING_BY_BANK_LANE_SQL = f"""
WITH {_BASE}, {_RATED_LOANS}
SELECT bank, lane, count(*) AS n_loans, avg(rating) AS mean_rating, quantile_cont(rating, 0.5) AS median_rating
FROM rl WHERE rating IS NOT NULL GROUP BY ALL
"""

_FIRST_LOANS = """
first_loan AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_document ORDER BY disbursed_at, offer_id) AS rn_first
    FROM own) WHERE rn_first = 1)
"""

OWN_FIRST_LOAN_TERMS_SQL = f"""
WITH {_BASE}, {_FIRST_LOANS}
SELECT lane, count(*) AS n_clients, sum(credit_amount) AS total_amount, avg(credit_amount) AS mean_amount,
       quantile_cont(credit_amount, 0.5) AS median_amount, avg(interest_rate) AS mean_rate,
       quantile_cont(interest_rate, 0.5) AS median_rate, avg(maximum_term) AS mean_term,
       quantile_cont(maximum_term, 0.5) AS median_term
FROM first_loan WHERE year(disbursed_at) = 2025 AND lane IS NOT NULL GROUP BY ALL
"""

OWN_FIRST_LOAN_DELINQUENCY_SQL = f"""
WITH {_BASE}, {_FIRST_LOANS},
fl AS (SELECT * FROM first_loan WHERE over30_mob3 IS NOT NULL AND lane IS NOT NULL),
r AS (
  SELECT fl.offer_id, (
    SELECT p.rating_value FROM policy_runs p
    WHERE p.document = fl.customer_document AND p.processed_at <= fl.disbursed_at
    ORDER BY p.processed_at DESC, p.run_id DESC LIMIT 1) AS rating
  FROM fl)
SELECT lane, count(*) AS n_loans, count(*) FILTER (WHERE over30_mob3) AS n_over30,
       (count(*) FILTER (WHERE over30_mob3)) / count(*) AS share_over30, quantile_cont(rating, 0.5) AS median_rating
FROM fl JOIN r USING (offer_id) GROUP BY ALL
"""

DELINQUENCY_BY_BANK_LANE_SQL = f"""
WITH {_BASE},
l AS (SELECT ml.*, apb.bank FROM ml JOIN apb USING (root, month)
      WHERE ml.eligible_over30_mob3 AND ml.lane IS NOT NULL
        AND ml.month BETWEEN DATE '2024-01-01' AND DATE '2025-08-01'),
s AS (SELECT bank, lane, count(*) AS n_eligible, count(*) FILTER (WHERE over30_mob3) AS n_over30,
             sum(full_debt_3m) AS debt_3m, sum(full_problem_3m) AS problem_3m FROM l GROUP BY ALL)
SELECT bank, lane, n_eligible, n_over30, n_over30 / n_eligible AS share_count, debt_3m, problem_3m,
       CASE WHEN debt_3m <> 0 THEN problem_3m / debt_3m END AS share_money
FROM s
"""

OFFER_MARKET_GAP_SQL = f"WITH {_BASE} SELECT * FROM gap"

OFFER_GAP_BY_TURNOVER_SOURCE_SQL = f"""
WITH {_BASE},
g AS (SELECT * FROM gap WHERE lane IS NOT NULL AND EXISTS (
        SELECT 1 FROM policy_runs p WHERE p.turnover_source = 'acquirer'
          AND substr(p.document, 1, 8) = gap.root AND date_trunc('month', p.processed_at)::DATE = gap.month))
SELECT lane, month, count(*) AS n, avg(gap_limit) AS mean_gap_limit, quantile_cont(gap_limit, 0.5) AS median_gap_limit,
       avg(gap_rate) AS mean_gap_rate, quantile_cont(gap_rate, 0.5) AS median_gap_rate,
       avg(gap_term) AS mean_gap_term, quantile_cont(gap_term, 0.5) AS median_gap_term
FROM g GROUP BY ALL
"""

_GAP_BANK = """
gb AS (SELECT gap.*, apb.bank, CASE WHEN apb.bank = 'Conta Propria' THEN 'own' ELSE 'other' END AS bank_group
       FROM gap JOIN apb USING (root, month) WHERE gap.gap_limit IS NOT NULL)
"""

GAP_MONTHLY_SUMMARY_SQL = f"""
WITH {_BASE}, {_GAP_BANK}
SELECT month, bank_group, count(*) AS n, 100.0 * avg(CASE WHEN gap_limit > 0 THEN 1.0 ELSE 0.0 END) AS pct_positive,
       quantile_cont(gap_limit, 0.5) AS median_gap_limit
FROM gb GROUP BY ALL
"""

GAP_HISTOGRAM_BY_BANK_SQL = f"""
WITH {_BASE}, {_GAP_BANK},
long AS (SELECT bank, 'limit' AS measure, floor(gap_limit / 50000.0) * 50000.0 AS bin_start FROM gb
         UNION ALL
         SELECT bank, 'term', floor(gap_term / 10.0) * 10.0 FROM gb WHERE gap_term IS NOT NULL),
c AS (SELECT bank, measure, CAST(bin_start AS DOUBLE) AS bin_start, count(*) AS n FROM long GROUP BY ALL)
SELECT bank, measure, bin_start, n, n / sum(n) OVER (PARTITION BY bank, measure) AS share FROM c
"""

BANK_TERMS_LINE_SIDE_SQL = f"""
WITH {_BASE},
b AS (SELECT apb.bank, avg(ml.credit) AS mean_credit, avg(ml.term_months) AS mean_term,
             avg(ml.implicit_rate) AS mean_rate
      FROM ml JOIN apb USING (root, month) WHERE ml.lane = 'automatic' AND ml.month {_IN_RANGE} GROUP BY ALL),
line AS (SELECT regr_slope(mean_rate, mean_credit) AS slope, regr_intercept(mean_rate, mean_credit) AS icpt FROM b),
f AS (SELECT b.*, line.icpt + line.slope * b.mean_credit AS fitted_rate FROM b, line)
SELECT bank, mean_credit, mean_term, mean_rate, fitted_rate,
       CASE WHEN mean_rate IS NULL OR fitted_rate IS NULL THEN NULL
            WHEN mean_rate > fitted_rate THEN 'above' WHEN mean_rate < fitted_rate THEN 'below' ELSE 'on' END AS side
FROM f
"""

ENRICHED_GAP_TABLE_SQL = f"""
WITH {_BASE},
hist AS (
  SELECT *,
    stddev_samp(full_debt_act) OVER w AS prior_debt_std,
    quantile_cont(credit, 0.5) OVER w AS prior_credit_median,
    avg(credit) OVER w AS prior_credit_mean
  FROM ml
  WINDOW w AS (PARTITION BY root ORDER BY month, credit, implicit_rate NULLS FIRST, term_months NULLS FIRST,
               full_debt_act ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)),
one_bank AS (SELECT root, month, bank FROM (
  SELECT *, row_number() OVER (PARTITION BY root, month ORDER BY trailing_3m DESC, document) AS rn FROM apb)
  WHERE rn = 1),
est AS (SELECT DISTINCT * FROM establishments),
head AS (SELECT * FROM (
  SELECT substr(cpf_cnpj, 1, 8) AS root, year(activity_start_date) AS start_year, cnae_main, uf,
         row_number() OVER (PARTITION BY substr(cpf_cnpj, 1, 8) ORDER BY cpf_cnpj) AS rn
  FROM est WHERE is_head_office) WHERE rn = 1),
partners AS (SELECT substr(cpf_cnpj, 1, 8) AS root, count(DISTINCT p) AS n_partners
             FROM est, unnest(partner_documents) AS t(p) GROUP BY ALL)
SELECT h.root, h.month, b.bank, h.credit, h.term_months, h.implicit_rate, head.start_year, head.cnae_main, head.uf,
       coalesce(partners.n_partners, 0) AS n_partners, coalesce(partners.n_partners, 0) > 1 AS multi_partner, h.prior_debt_std, h.prior_credit_median,
       h.prior_credit_mean, o.credit_limit - h.credit AS gap_limit
FROM hist h JOIN one_bank b USING (root, month)
LEFT JOIN head ON head.root = h.root
LEFT JOIN partners ON partners.root = h.root
LEFT JOIN offer_last o ON o.root = h.root AND o.month = h.month
WHERE h.month >= DATE '2024-01-01'
"""

CAMPAIGN_TARGET_LIST_SQL = f"""
WITH {_BASE},
latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_document ORDER BY uploaded_at DESC, offer_id DESC) AS rn
  FROM credit_offers) WHERE rn = 1)
SELECT pb.document, pb.bank, l.offer_id, l.credit_limit, l.interest_rate, l.maximum_term
FROM pb JOIN latest l ON l.customer_document = pb.document
WHERE pb.month = DATE '2025-11-01' AND pb.bank IN ('Aurora', 'Meridiano', 'Horizonte')
  AND lower(trim(l.status)) = 'available' AND l.credit_limit > 0 AND l.credit_limit <= 500000
  AND substr(l.customer_document, 9, 4) = '0001' AND l.customer_document_type = 'CNPJ'
"""

LATEST_POLICY_PER_DOCUMENT_MONTH_SQL = f"""
SELECT document, month, run_id, processed_at, eligible, rating_value, {_rating('credit_rating')} AS rating_number,
       model_version, reasons_not_eligible, risk_group
FROM (SELECT *, date_trunc('month', processed_at)::DATE AS month,
             row_number() OVER (PARTITION BY document, date_trunc('month', processed_at)
                                ORDER BY processed_at DESC, run_id DESC) AS rn FROM policy_runs)
WHERE rn = 1
"""

NO_OFFER_REASONS_BY_BANK_SQL = f"""
WITH {_BASE},
lr AS ({LATEST_POLICY_PER_DOCUMENT_MONTH_SQL}),
runs AS (SELECT substr(document, 1, 8) AS root, (month + INTERVAL 1 MONTH)::DATE AS month,
                reasons_not_eligible AS reason
         FROM lr WHERE substr(document, 9, 4) = '0001' AND reasons_not_eligible IS NOT NULL
           AND trim(reasons_not_eligible) <> ''),
l AS (SELECT ml.root, ml.month, apb.bank FROM ml JOIN apb USING (root, month)
      WHERE ml.lane = 'automatic' AND ml.month >= DATE '2025-01-01')
SELECT l.bank, runs.reason, count(*) AS n_loans FROM l JOIN runs USING (root, month)
GROUP BY ALL HAVING count(*) > 10
"""

TOP_RATING_WITHOUT_REFUSAL_SQL = f"""
SELECT model_version, date_trunc('month', processed_at)::DATE AS month, count(*) AS n_runs,
       count(DISTINCT document) AS n_documents
FROM policy_runs
WHERE {_rating('credit_rating')} = 10 AND (reasons_not_eligible IS NULL OR trim(reasons_not_eligible) = '')
  AND NOT ends_with(model_version, '-shadow')
GROUP BY ALL
"""

ELIGIBILITY_BACKTEST_SQL = """
WITH last_reason AS (
  SELECT document, reasons_not_eligible FROM (
    SELECT *, row_number() OVER (PARTITION BY document ORDER BY processed_at DESC, run_id DESC) AS rn
    FROM policy_runs WHERE processed_at < TIMESTAMP '2025-06-01 00:00:00' AND reasons_not_eligible IS NOT NULL)
  WHERE rn = 1),
refused AS (SELECT document, substr(document, 1, 8) AS root, trim(reasons_not_eligible) AS reason
            FROM last_reason WHERE trim(reasons_not_eligible) <> ''),
credit AS (SELECT CASE WHEN length(root_document_number) < 8 THEN lpad(root_document_number, 8, '0')
                       ELSE root_document_number END AS root, sum(credit) AS credit
           FROM market_loans WHERE reference_date >= DATE '2025-06-01' AND reference_date < DATE '2025-12-01'
           GROUP BY ALL)
SELECT reason, count(DISTINCT document) AS n_documents,
       count(DISTINCT CASE WHEN credit > 0 THEN document END) AS n_borrowers, coalesce(sum(credit), 0) AS credit_total
FROM refused LEFT JOIN credit USING (root) GROUP BY ALL
"""
