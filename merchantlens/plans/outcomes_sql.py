"""DuckDB statements that state what the jobs of ``outcomes`` return."""

from merchantlens.plans.competition_sql import PRINCIPAL_BANK_SQL
from merchantlens.plans.offers_sql import OFFER_MARKET_GAP_SQL
from merchantlens.plans.reports_sql import COMM_FLAGS_BY_MERCHANT_MONTH_SQL

LOST_LOANS_BY_AWARENESS_SQL = f"""
WITH banks AS (
    SELECT left(document, 8) AS root, month, arg_max(bank, trailing_3m) AS bank
    FROM ({PRINCIPAL_BANK_SQL}) WHERE trailing_3m > 0 GROUP BY ALL),
aware AS (SELECT DISTINCT left(document, 8) AS root, month FROM ({COMM_FLAGS_BY_MERCHANT_MONTH_SQL}) WHERE any_interacted)
SELECT bank, (root, month) IN (SELECT (root, month) FROM aware) AS aware, count(*) AS n_loans, sum(credit) AS credit_total,
       count(*) FILTER (credit_limit >= credit) AS n_limit_enough, coalesce(sum(credit) FILTER (credit_limit >= credit), 0) AS credit_limit_enough
FROM ({OFFER_MARKET_GAP_SQL}) JOIN banks USING (root, month)
WHERE year(month) = 2025 AND lane = 'automatic' GROUP BY ALL
"""

PRINCIPAL_BANK_RETENTION_SQL = f"""
WITH used AS MATERIALIZED (SELECT document, bank, month FROM ({PRINCIPAL_BANK_SQL}) WHERE trailing_3m > 0),
islands AS (
    SELECT document, bank, min(month) AS first, max(month) AS last, count(*) AS months
    FROM (SELECT *, month - to_months((row_number() OVER (PARTITION BY document, bank ORDER BY month))::INT) AS island FROM used)
    GROUP BY document, bank, island),
stays AS (
    SELECT i.bank, i.months, EXISTS (FROM used u WHERE u.document = i.document AND u.bank <> i.bank AND u.month = i.last + INTERVAL 1 MONTH) AS left_bank
    FROM islands i WHERE EXISTS (FROM used u WHERE u.document = i.document AND u.bank <> i.bank AND u.month = i.first - INTERVAL 1 MONTH)),
held AS (SELECT bank, unnest(range(1, max(months) + 1)) AS months_held FROM stays GROUP BY bank),
counts AS (
    SELECT h.bank, months_held, count(*) FILTER (months >= months_held) AS n_at_risk, count(*) FILTER (months = months_held AND left_bank) AS n_left
    FROM held h JOIN stays s ON h.bank = s.bank GROUP BY ALL)
SELECT *, product(1 - n_left / n_at_risk) OVER (PARTITION BY bank ORDER BY months_held) AS share_staying FROM counts
"""

RATING_MODEL_POWER_SQL = """
WITH loans AS (SELECT DISTINCT * FROM credit_offers WHERE disbursed_at IS NOT NULL AND over30_mob3 IS NOT NULL),
rated AS (
    SELECT offer_id, model_version, any_value(over30_mob3) AS late, max_by(coalesce(rating_value, -1), (processed_at, run_id)) AS rating
    FROM loans JOIN policy_runs ON document = customer_document AND processed_at <= disbursed_at GROUP BY ALL),
known AS (FROM rated WHERE rating >= 0),
pairs AS (
    SELECT a.model_version, avg(CASE WHEN a.rating < b.rating THEN 1 WHEN a.rating = b.rating THEN 0.5 ELSE 0 END) AS auc
    FROM known a JOIN known b ON a.model_version = b.model_version AND a.late AND NOT b.late GROUP BY ALL),
gaps AS (
    SELECT x.model_version, x.rating, abs(avg((k.rating <= x.rating)::INT) FILTER (k.late) - avg((k.rating <= x.rating)::INT) FILTER (NOT k.late)) AS gap
    FROM (SELECT DISTINCT model_version, rating FROM known) x JOIN known k ON x.model_version = k.model_version GROUP BY ALL)
SELECT model_version, count(*) AS n_loans, count(*) FILTER (late) AS n_over30, any_value(auc) AS auc,
       (SELECT max(gap) FROM gaps g WHERE g.model_version = k.model_version) AS ks
FROM known k LEFT JOIN pairs USING (model_version) GROUP BY model_version
"""

VOLUME_AROUND_LOANS_SQL = """
WITH mm AS (SELECT document, reference_month::DATE AS month, tpv_own FROM merchant_months WHERE document[9:12] = '0001'),
firsts AS (
    SELECT 'market' AS source, document, min(date_trunc('month', reference_date))::DATE AS loan
    FROM market_loans JOIN (SELECT DISTINCT document FROM mm) ON left(document, 8) = lpad(root_document_number, 8, '0') GROUP BY ALL
    UNION ALL
    SELECT 'own', document, min(date_trunc('month', disbursed_at))::DATE
    FROM credit_offers JOIN (SELECT DISTINCT document FROM mm) ON document = customer_document WHERE disbursed_at IS NOT NULL GROUP BY ALL),
rows AS (
    SELECT source, datediff('month', loan, now.month) AS "offset", now.tpv_own AS volume, base.tpv_own AS base
    FROM firsts JOIN mm now USING (document) JOIN mm base ON base.document = firsts.document AND base.month = loan - INTERVAL 1 MONTH)
SELECT source, "offset"::INT AS "offset", count(volume) AS n_documents, coalesce(sum(volume), 0) AS volume, sum(volume) / nullif(sum(base), 0) AS volume_index
FROM (SELECT unnest(['market', 'own']) AS source) CROSS JOIN (SELECT unnest(range(-6, 7)) AS "offset") LEFT JOIN rows USING (source, "offset")
GROUP BY ALL
"""
