"""Reference SQL for the jobs that set clients against the outside market."""

_CLIENTS = """
clients AS (SELECT DISTINCT CASE WHEN length(document_number) < 14 THEN lpad(document_number, 14, '0') ELSE document_number END AS document
            FROM terminals WHERE document_number IS NOT NULL),
active AS (SELECT DISTINCT CASE WHEN length(document) < 14 THEN lpad(document, 14, '0') ELSE document END AS document,
                  CAST(date_trunc('month', reference_month) AS DATE) AS month
           FROM merchant_months WHERE acquirer_a_active_30d AND document IS NOT NULL),
types AS (SELECT a.document, a.month, lower(trim(client_type)) AS client_type
          FROM client_types c JOIN active a ON lpad(c.document, CAST(greatest(14, length(c.document)) AS INTEGER), '0') = a.document
               AND CAST(date_trunc('month', c.reference_month) AS DATE) = a.month
          WHERE trim(client_type) <> '')
"""

CLIENT_NOVELTY_SQL = f"""
WITH {_CLIENTS}
SELECT a.document, count(DISTINCT CASE WHEN t.client_type = 'new client' THEN t.month END) AS new_client_months,
       count(DISTINCT t.client_type) AS n_client_types
FROM (SELECT DISTINCT document FROM active) a JOIN clients USING (document) LEFT JOIN types t USING (document)
GROUP BY a.document
"""

EXTERNAL_ACQUIRER_MATCH_SQL = f"""
WITH {_CLIENTS},
ids AS (SELECT DISTINCT lpad(cpf_cnpj, CAST(greatest(14, length(cpf_cnpj)) AS INTEGER), '0') AS document, tam_id FROM tam_merchants WHERE cpf_cnpj IS NOT NULL)
SELECT c.document, count(i.tam_id) > 0 AS in_market, count(DISTINCT i.tam_id) AS n_market_ids,
       count(DISTINCT CASE WHEN trim(q.acquirer) <> '' THEN lower(trim(q.acquirer)) END) AS n_acquirers,
       count(i.tam_id) > 0 AND c.document IN (SELECT document FROM types WHERE client_type = 'micro') AS is_micro
FROM clients c LEFT JOIN ids i USING (document) LEFT JOIN tam_acquirers q USING (tam_id)
GROUP BY c.document
"""

RATE_SPREAD_OVER_BASE_SQL = """
WITH base AS (SELECT CAST(date_trunc('month', rate_date) AS DATE) AS month, pow(1 + arg_max(annual_rate, rate_date) / 100, 1.0 / 12) - 1 AS base_rate
              FROM base_rate GROUP BY 1),
rates AS (SELECT CAST(date_trunc('month', reference_date) AS DATE) AS month, implicit_rate AS market, NULL AS own FROM market_loans
          UNION ALL
          SELECT CAST(date_trunc('month', uploaded_at) AS DATE), NULL, interest_rate FROM (SELECT DISTINCT * FROM credit_offers))
SELECT month, any_value(base_rate) AS base_rate, count(market) AS n_market, avg(market - base_rate) AS mean_market_spread,
       median(market - base_rate) AS median_market_spread, count(own) AS n_own, avg(own - base_rate) AS mean_own_spread,
       median(own - base_rate) AS median_own_spread
FROM rates JOIN base USING (month) WHERE market IS NOT NULL OR own IS NOT NULL
GROUP BY month
"""
