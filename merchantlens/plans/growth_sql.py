"""Reference SQL (DuckDB dialect) for the growth-study panels, over views named like the input tables."""

# Registry rows of one company id are copies; head offices carry the is_head_office flag.
_REGISTRY = """
est AS (SELECT DISTINCT cpf_cnpj, municipality_code, substr(cnae_main, 1, 2) AS sector, is_head_office
        FROM establishments)"""

_QUANTITY_PANEL = """
sizes AS (SELECT municipality_code, count(DISTINCT cpf_cnpj) AS municipality_size
          FROM est WHERE is_head_office GROUP BY 1),
qp AS (
  SELECT m.document, date_trunc('month', m.reference_month)::DATE AS month, m.tpv_own,
         CASE WHEN m.average_ticket_size IS NULL OR m.average_ticket_size = 0 THEN NULL
              ELSE m.tpv_own / m.average_ticket_size END AS quantity,
         m.tpv_own * m.share_tpv_credit AS credit_volume,
         e.municipality_code, e.sector, s.municipality_size
  FROM merchant_months m
  LEFT JOIN est e ON e.cpf_cnpj = m.document
  LEFT JOIN sizes s ON s.municipality_code = e.municipality_code
  WHERE m.reference_month >= TIMESTAMP '2024-08-01')"""

QUANTITY_PANEL_SQL = f"""
WITH {_REGISTRY}, {_QUANTITY_PANEL}
SELECT document, month, tpv_own, quantity, credit_volume, municipality_code, sector, municipality_size FROM qp
"""

FEATURE_PANEL_SQL = f"""
WITH {_REGISTRY}, {_QUANTITY_PANEL},
f AS (SELECT document, month, ln(tpv_own) AS log_tpv,
             CASE WHEN quantity > 0 THEN ln(quantity) END AS log_quantity, municipality_code, sector
      FROM qp WHERE tpv_own > 0),
comp AS (SELECT sector, municipality_code, count(DISTINCT cpf_cnpj) AS competitors
         FROM est WHERE is_head_office GROUP BY 1, 2),
links AS (SELECT DISTINCT cpf_cnpj, partner
          FROM (SELECT cpf_cnpj, unnest(partner_documents) AS partner FROM establishments)
          WHERE partner IS NOT NULL),
roots AS (SELECT partner, count(DISTINCT substr(cpf_cnpj, 1, 8)) AS n_roots FROM links GROUP BY 1),
reach AS (SELECT l.cpf_cnpj, avg(r.n_roots) AS partner_reach FROM links l JOIN roots r USING (partner) GROUP BY 1)
SELECT f.document, f.month, f.log_tpv, f.log_quantity, p.log_tpv AS prev_log_tpv, c.competitors, r.partner_reach
FROM f
LEFT JOIN f p ON p.document = f.document AND p.month = (f.month - INTERVAL 1 MONTH)::DATE
LEFT JOIN comp c ON c.sector = f.sector AND c.municipality_code = f.municipality_code
LEFT JOIN reach r ON r.cpf_cnpj = f.document
"""

GROWTH_COHORT_SQL = """
WITH est AS (SELECT DISTINCT cpf_cnpj, municipality_code, substr(cnae_main, 1, 2) AS sector FROM establishments
             WHERE municipality_code IS NOT NULL AND cnae_main IS NOT NULL),
mm AS (SELECT DISTINCT document, date_trunc('month', reference_month)::DATE AS month, tpv_own, average_ticket_size
       FROM merchant_months
       WHERE reference_month >= TIMESTAMP '2025-01-01' AND reference_month < TIMESTAMP '2025-12-01'
         AND tpv_own >= 1 AND average_ticket_size > 0 AND share_tpv_credit BETWEEN 0 AND 1),
complete AS (SELECT document FROM mm GROUP BY 1 HAVING count(DISTINCT month) = 11)
SELECT mm.document, mm.month, ln(mm.tpv_own / mm.average_ticket_size) AS log_quantity,
       ln(mm.average_ticket_size) AS log_ticket, e.municipality_code, e.sector
FROM mm JOIN complete USING (document) JOIN est e ON e.cpf_cnpj = mm.document
"""
