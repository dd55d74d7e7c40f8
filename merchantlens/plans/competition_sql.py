"""Reference SQL (DuckDB dialect) for the competition tables, over views named like the input tables.

Written independently of the DataFrame jobs (a dense terminal x calendar
grid with a range join, correlated month offsets), these statements state
what each table holds and serve as test oracles on small data.
"""

CANONICAL_TERMINAL_DOCS = """
SELECT DISTINCT affiliation_code,
       CASE WHEN length(document_number) < 14 THEN lpad(document_number, 14, '0') ELSE document_number END
         AS document_number
FROM terminals WHERE document_number IS NOT NULL
"""

SETTLEMENT_BANK_BY_TERMINAL_MONTH_SQL = f"""
WITH ch AS (
  SELECT affiliation_code, bank, date_trunc('month', execution_date)::DATE AS month,
         row_number() OVER (PARTITION BY affiliation_code, date_trunc('month', execution_date)
                            ORDER BY execution_date DESC, bank ASC) AS rn
  FROM settlement_changes),
docs AS ({CANONICAL_TERMINAL_DOCS})
SELECT ch.affiliation_code, ch.month, ch.bank, docs.document_number
FROM ch JOIN docs USING (affiliation_code) WHERE rn = 1
"""

TERMINAL_MONTHLY_VOLUME_SQL = """
SELECT terminal_code, date_trunc('month', reference_date)::DATE AS month,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount, CAST(sum(transaction_qty) AS BIGINT) AS transaction_qty,
       count(*) AS n_batches
FROM (SELECT DISTINCT * FROM terminal_volume) GROUP BY ALL
"""

MERCHANT_BANK_MONTH_PANEL_SQL = f"""
WITH cal AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2025-11-01', INTERVAL 1 MONTH))::DATE AS month),
grid AS (SELECT t.affiliation_code, c.month FROM (SELECT DISTINCT affiliation_code FROM settlement_changes) t, cal c),
cell AS (
  SELECT g.affiliation_code, g.month, s.bank,
         row_number() OVER (PARTITION BY g.affiliation_code, g.month ORDER BY s.execution_date DESC, s.bank ASC) AS rn
  FROM grid g JOIN settlement_changes s
    ON s.affiliation_code = g.affiliation_code AND s.execution_date < g.month + INTERVAL 1 MONTH),
mapped AS (
  SELECT cell.affiliation_code, cell.month, b.bank_name AS bank
  FROM cell JOIN bank_codes b ON b.code_kind = 'settlement_name' AND b.code = cell.bank WHERE rn = 1),
vol AS ({TERMINAL_MONTHLY_VOLUME_SQL}),
docs AS ({CANONICAL_TERMINAL_DOCS})
SELECT docs.document_number, m.month, m.bank, coalesce(sum(CAST(vol.amount AS DOUBLE)), 0) AS amount,
       count(*) AS n_terminals
FROM mapped m
LEFT JOIN vol ON vol.terminal_code = m.affiliation_code AND vol.month = m.month
JOIN docs ON docs.affiliation_code = m.affiliation_code
GROUP BY ALL
"""

PRINCIPAL_BANK_SQL = f"""
WITH panel AS ({MERCHANT_BANK_MONTH_PANEL_SQL}),
names AS (SELECT DISTINCT bank_name FROM bank_codes),
flows AS (
  SELECT document_number AS document, month, bank, amount AS value FROM panel
  UNION ALL
  SELECT p.cpf_cnpj, try_strptime(p.request_month, '%m-%Y')::DATE, n.bank_name, coalesce(p.disbursed_value, 0)
  FROM program_loans p JOIN names n ON lower(trim(p.bank_name)) = lower(trim(n.bank_name))
  UNION ALL
  SELECT x.source_document, x.month, b.bank_name, coalesce(x.total_amount, 0)
  FROM pix_transfers x JOIN bank_codes b ON b.code_kind = 'ispb' AND b.code = x.target_bank_ispb
  WHERE x.relation_type = 'same_owner'),
f AS (SELECT * FROM flows WHERE length(document) = 14 AND month IS NOT NULL),
months AS (SELECT DISTINCT month FROM f),
pairs AS (SELECT DISTINCT document, bank FROM f WHERE substr(document, 9, 4) = '0001'),
vm AS (SELECT document, bank, month, sum(value) AS v FROM f GROUP BY ALL),
grid AS (
  SELECT p.document, p.bank, m.month, coalesce(v0.v, 0) AS value_month,
         coalesce(v0.v, 0) + coalesce(v1.v, 0) + coalesce(v2.v, 0) AS trailing_3m
  FROM pairs p CROSS JOIN months m
  LEFT JOIN vm v0 ON v0.document = p.document AND v0.bank = p.bank AND v0.month = m.month
  LEFT JOIN vm v1 ON v1.document = p.document AND v1.bank = p.bank AND v1.month = (m.month - INTERVAL 1 MONTH)::DATE
  LEFT JOIN vm v2 ON v2.document = p.document AND v2.bank = p.bank AND v2.month = (m.month - INTERVAL 2 MONTH)::DATE),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY document, month ORDER BY trailing_3m DESC, bank ASC) AS rn,
         CAST(count(*) OVER (PARTITION BY document, month) AS INTEGER) AS n_banks
  FROM grid),
flags AS (
  SELECT document, date_trunc('month', reference_month)::DATE AS month,
         any_value(acquirer_a_active_30d) AS acquirer_a_active_30d,
         any_value(acquirer_b_active_30d) AS acquirer_b_active_30d
  FROM merchant_months GROUP BY ALL)
SELECT r.document, r.month, r.bank, r.n_banks, r.value_month, r.trailing_3m,
       flags.acquirer_a_active_30d, flags.acquirer_b_active_30d
FROM ranked r LEFT JOIN flags USING (document, month) WHERE rn = 1
"""

BANK_SHARE_QUARTERLY_SQL = f"""
WITH pb AS ({PRINCIPAL_BANK_SQL}),
q AS (SELECT * FROM pb WHERE trailing_3m > 0 AND month(month) IN (3, 6, 9, 12)),
c AS (SELECT month, bank, count(DISTINCT document) AS n_documents FROM q GROUP BY ALL),
t AS (SELECT month, count(DISTINCT document) AS total FROM q GROUP BY ALL)
SELECT c.month, c.bank, c.n_documents, c.n_documents / t.total AS share FROM c JOIN t USING (month)
"""

BANK_NAME_MAPPING_AUDIT_SQL = """
SELECT 'settlement' AS source, bank AS raw_code, count(*) AS n_rows, CAST(NULL AS DOUBLE) AS amount
FROM settlement_changes s
WHERE NOT EXISTS (SELECT 1 FROM bank_codes b WHERE b.code_kind = 'settlement_name' AND b.code = s.bank)
GROUP BY ALL
UNION ALL
SELECT 'pix', target_bank_ispb, count(*), sum(total_amount)
FROM pix_transfers x
WHERE NOT EXISTS (SELECT 1 FROM bank_codes b WHERE b.code_kind = 'ispb' AND b.code = x.target_bank_ispb)
GROUP BY ALL
UNION ALL
SELECT 'program', bank_name, count(*), sum(disbursed_value)
FROM program_loans p
WHERE NOT EXISTS (SELECT 1 FROM bank_codes b WHERE lower(trim(b.bank_name)) = lower(trim(p.bank_name)))
GROUP BY ALL
"""

PROGRAM_LOANS_BY_BANK_MONTH_SQL = """
WITH names AS (SELECT DISTINCT bank_name FROM bank_codes),
l AS (SELECT p.*, try_strptime(p.request_month, '%m-%Y')::DATE AS month,
             coalesce(n.bank_name, 'unmatched') AS bank
      FROM program_loans p LEFT JOIN names n ON lower(trim(p.bank_name)) = lower(trim(n.bank_name)))
SELECT bank, month, count(*) AS n_loans, count(DISTINCT cpf_cnpj) AS n_documents,
       coalesce(sum(disbursed_value), 0) AS disbursed_total
FROM l WHERE month IS NOT NULL GROUP BY ALL
"""

SETTLEMENT_SWITCH_COUNTS_SQL = """
WITH n AS (
  SELECT s.affiliation_code, s.execution_date, s.bank, coalesce(b.bank_name, 'unmatched') AS to_bank
  FROM settlement_changes s LEFT JOIN bank_codes b ON b.code_kind = 'settlement_name' AND b.code = s.bank),
l AS (SELECT *, lag(to_bank) OVER (PARTITION BY affiliation_code ORDER BY execution_date, bank) AS from_bank FROM n)
SELECT date_trunc('month', execution_date)::DATE AS month, from_bank, to_bank, count(*) AS n_switches,
       count(DISTINCT affiliation_code) AS n_terminals
FROM l WHERE from_bank IS NOT NULL AND from_bank <> to_bank GROUP BY ALL
"""

PRINCIPAL_BANK_SWITCHES_SQL = f"""
WITH pb AS (SELECT document, month, bank FROM ({PRINCIPAL_BANK_SQL}) WHERE trailing_3m > 0)
SELECT cur.month, prev.bank AS from_bank, cur.bank AS to_bank, count(*) AS n_documents
FROM pb cur JOIN pb prev ON prev.document = cur.document AND prev.month = (cur.month - INTERVAL 1 MONTH)::DATE
WHERE prev.bank <> cur.bank
GROUP BY ALL
"""

BANK_SHARE_BY_MONTH_SQL = f"""
WITH pb AS (SELECT * FROM ({PRINCIPAL_BANK_SQL}) WHERE trailing_3m > 0),
t AS (SELECT month, count(DISTINCT document) AS total FROM pb GROUP BY ALL)
SELECT month, bank, count(DISTINCT document) AS n_documents, sum(value_month) AS value,
       count(DISTINCT document) / any_value(total) AS share
FROM pb JOIN t USING (month) GROUP BY month, bank
"""

PROGRAM_LOAN_BANK_CAPTURE_SQL = f"""
WITH pb AS (SELECT document, month, bank FROM ({PRINCIPAL_BANK_SQL}) WHERE trailing_3m > 0),
names AS (SELECT DISTINCT bank_name FROM bank_codes),
l AS (SELECT p.cpf_cnpj AS document, n.bank_name AS lender, min(try_strptime(p.request_month, '%m-%Y')::DATE) AS month
      FROM program_loans p JOIN names n ON lower(trim(p.bank_name)) = lower(trim(n.bank_name)) GROUP BY ALL),
m AS (SELECT l.*, b.bank AS before, a.bank AS after
      FROM l JOIN pb b ON b.document = l.document AND b.month = (l.month - INTERVAL 1 MONTH)::DATE
             JOIN pb a ON a.document = l.document AND a.month = (l.month + INTERVAL 6 MONTH)::DATE
      WHERE b.bank <> l.lender)
SELECT lender AS bank, count(*) AS n_merchants, count(*) FILTER (WHERE after = lender) AS n_won,
       count(*) FILTER (WHERE after = before) AS n_stayed, count(*) FILTER (WHERE after = lender) / count(*) AS share_won
FROM m GROUP BY lender
"""
