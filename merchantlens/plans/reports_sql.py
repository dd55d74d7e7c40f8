"""Reference SQL (DuckDB dialect) for campaign, data-quality and merchant-metric reports."""

COMM_FLAGS_BY_MERCHANT_MONTH_SQL = """
WITH m AS (
  SELECT document, date_trunc('month', partition_date)::DATE AS month, channel, sent,
         CASE WHEN channel IN ('email', 'sms', 'whatsapp', 'in_app') THEN coalesce(delivered, false) END AS d,
         coalesce(opened, false) OR coalesce(clicked, false) OR coalesce(primary_button_clicked, false) AS i
  FROM (SELECT DISTINCT * FROM messages))
SELECT document, month, count(*) AS n_messages, bool_or(sent) AS any_sent, bool_or(d) AS any_delivered,
       bool_or(i) AS any_interacted, count(DISTINCT channel) AS n_channels
FROM m GROUP BY ALL
"""

CAMPAIGN_FUNNEL_DAILY_SQL = """
WITH m AS (SELECT DISTINCT * FROM messages WHERE contains(lower(journey_name), 'concorr')),
st AS (SELECT customer_document AS document, lower(trim(status)) AS offer_status FROM (
         SELECT *, row_number() OVER (PARTITION BY customer_document ORDER BY uploaded_at DESC, offer_id DESC) AS rn
         FROM credit_offers) WHERE rn = 1)
SELECT m.partition_date AS day, m.channel, lower(trim(m.brand)) AS brand, m.treatment,
       coalesce(st.offer_status, 'no_offer') AS offer_status, count(*) AS n_messages,
       count(*) FILTER (WHERE sent) AS n_sent, count(*) FILTER (WHERE delivered) AS n_delivered,
       count(*) FILTER (WHERE opened OR clicked OR primary_button_clicked) AS n_interacted,
       count(DISTINCT m.document) AS n_documents
FROM m LEFT JOIN st USING (document) GROUP BY ALL
"""

_CANON = "CASE WHEN length({c}) < 14 THEN lpad({c}, 14, '0') ELSE {c} END"


def _canon(c: str) -> str:
    return _CANON.format(c=c)


def _check(c: str, weights: tuple) -> str:
    terms = " + ".join(f"CAST(substr({c}, {i + 1}, 1) AS INTEGER) * {w}" for i, w in enumerate(weights))
    return f"CASE WHEN ({terms}) % 11 < 2 THEN 0 ELSE 11 - ({terms}) % 11 END"


_W1 = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
_W2 = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)

DOCUMENT_ID_REPAIR_SQL = f"""
WITH raw AS (
  SELECT document_number AS raw_id FROM terminals
  UNION SELECT customer_document FROM credit_offers WHERE customer_document_type = 'CNPJ'
  UNION SELECT cpf_cnpj FROM establishments),
c AS (SELECT raw_id, {_canon('raw_id')} AS canonical FROM raw WHERE raw_id IS NOT NULL)
SELECT raw_id, canonical, substr(canonical, 1, 8) AS root, substr(canonical, 9, 4) AS branch,
       canonical <> raw_id AS was_padded,
       CASE WHEN regexp_full_match(canonical, '[0-9]{{14}}')
            THEN {_check('canonical', _W1)} = CAST(substr(canonical, 13, 1) AS INTEGER)
             AND {_check('canonical', _W2)} = CAST(substr(canonical, 14, 1) AS INTEGER)
            ELSE false END AS valid
FROM c
"""

LIST_COVERAGE_COUNTS_SQL = """
WITH l AS (
  SELECT DISTINCT 'terminals' AS list, document_number AS id FROM terminals WHERE document_number IS NOT NULL
  UNION SELECT 'credit_offers', customer_document FROM credit_offers WHERE customer_document IS NOT NULL
  UNION SELECT 'messages', document FROM messages WHERE document IS NOT NULL),
u AS (SELECT * FROM l UNION SELECT DISTINCT 'union', id FROM l),
p AS (SELECT DISTINCT document FROM merchant_months)
SELECT list, count(*) AS n_ids, count(p.document) AS n_in_panel,
       count(*) FILTER (WHERE length(id) = 14) AS n_len_14, count(*) FILTER (WHERE length(id) = 13) AS n_len_13,
       count(*) FILTER (WHERE length(id) = 11) AS n_len_11,
       count(*) FILTER (WHERE length(id) NOT IN (11, 13, 14)) AS n_len_other
FROM u LEFT JOIN p ON p.document = u.id GROUP BY ALL
"""

UNREGISTERED_DOCUMENTS_SQL = f"""
WITH c AS (
  SELECT cpf_cnpj AS document, 'registry' AS source FROM establishments WHERE is_head_office
  UNION SELECT {_canon('document_number')}, 'terminals' FROM terminals WHERE document_number IS NOT NULL)
SELECT document, source FROM c
WHERE document IS NOT NULL AND document NOT IN (SELECT document FROM merchant_months)
"""

PRODUCT_OVERLAP_MATRIX_SQL = f"""
WITH docs AS (
  SELECT {_canon('document_number')} AS document FROM terminals WHERE document_number IS NOT NULL
  UNION SELECT {_canon('document')} FROM merchant_months),
f AS (
  SELECT d.document,
    EXISTS (SELECT 1 FROM terminals t WHERE {_canon('t.document_number')} = d.document) AS reg_a,
    EXISTS (SELECT 1 FROM merchant_months m WHERE {_canon('m.document')} = d.document AND m.acquirer_a_active_30d)
      AS act_a,
    EXISTS (SELECT 1 FROM merchant_months m WHERE {_canon('m.document')} = d.document
            AND m.acquirer_b_active_30d IS NOT NULL) AS reg_b,
    EXISTS (SELECT 1 FROM merchant_months m WHERE {_canon('m.document')} = d.document AND m.acquirer_b_active_30d)
      AS act_b
  FROM docs d)
SELECT reg_a OR act_a AS registered_a, act_a AS active_a, reg_b OR act_b AS registered_b, act_b AS active_b,
       count(*) AS n_documents
FROM f GROUP BY ALL
"""

PARTNER_REACH_STATS_SQL = """
WITH est AS (SELECT DISTINCT * FROM establishments),
links AS (SELECT DISTINCT substr(cpf_cnpj, 1, 8) AS root, p AS partner FROM est, unnest(partner_documents) AS t(p)),
reach AS (SELECT partner, count(*) AS n_roots FROM links GROUP BY ALL),
roots AS (SELECT DISTINCT substr(cpf_cnpj, 1, 8) AS root FROM est)
SELECT r.root, count(l.partner) AS n_partners, avg(reach.n_roots) AS mean_companies_per_partner
FROM roots r LEFT JOIN links l USING (root) LEFT JOIN reach USING (partner) GROUP BY ALL
"""

OFFER_INTAKE_VALIDATION_SQL = """
WITH o AS (SELECT DISTINCT * FROM credit_offers),
r AS (
  SELECT offer_id, lower(trim(status)) AS status,
    CASE
      WHEN NOT coalesce(CASE customer_document_type
                          WHEN 'CNPJ' THEN regexp_full_match(customer_document, '[0-9]{14}')
                          WHEN 'CPF' THEN regexp_full_match(customer_document, '[0-9]{11}')
                          ELSE false END, false) THEN 'bad_document'
      WHEN NOT coalesce(lower(trim(status)) IN ('available', 'accepted', 'disbursed', 'expired', 'cancelled'), false)
        THEN 'bad_status'
      WHEN credit_limit IS NULL OR credit_limit <= 0 THEN 'missing_limit'
      WHEN coalesce(accepted_at < uploaded_at OR disbursed_at < uploaded_at, false) THEN 'bad_dates'
      WHEN (lower(trim(status)) = 'disbursed' OR disbursed_at IS NOT NULL) AND credit_amount IS NULL
        THEN 'disbursed_without_amount'
    END AS reason
  FROM o)
SELECT offer_id, status, reason IS NULL AS valid, reason FROM r
"""

PANEL_COMPLETENESS_BY_MONTH_SQL = """
WITH w AS (
  SELECT date_trunc('month', reference_month)::DATE AS month, count(DISTINCT document)::DOUBLE AS documents,
         count(average_ticket_size)::DOUBLE AS with_ticket,
         (count(*) - count(average_ticket_size))::DOUBLE AS without_ticket,
         100.0 * count(average_ticket_size) / count(*) AS pct_with_ticket
  FROM merchant_months GROUP BY ALL)
UNPIVOT w ON documents, with_ticket, without_ticket, pct_with_ticket INTO NAME measure VALUE value
"""

MONTHLY_CREDIT_VOLUME_SQL = """
SELECT date_trunc('month', reference_month)::DATE AS month, sum(tpv_own * share_tpv_credit) AS credit_volume,
       count(DISTINCT document) AS n_documents
FROM merchant_months GROUP BY ALL ORDER BY month
"""

LOAN_TAKERS_SQL = """
WITH b AS (SELECT document, date_trunc('month', reference_month)::DATE AS month,
                  coalesce(working_capital_taken, 0) AS borrowed FROM merchant_months),
l AS (SELECT *, lag(borrowed) OVER (PARTITION BY document ORDER BY month) AS prev FROM b),
p AS (SELECT *, CASE WHEN prev <> 0 THEN borrowed / prev - 1 END AS pct_change FROM l)
SELECT document, month, borrowed, pct_change,
       coalesce(pct_change > 0.10 AND borrowed <= 50000000 AND borrowed - prev <= 5000000, false) AS taker,
       coalesce(pct_change > 0.10, false) AS taker_uncapped
FROM p
"""


def _ddl_columns(ddl: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a DDL column list; commas inside type parameters do not split."""
    parts, depth, current = [], 0, ""
    for ch in ddl:
        depth += ch in "(<"
        depth -= ch in ")>"
        if ch == "," and depth == 0:
            parts.append(current)
            current = ""
        else:
            current += ch
    parts.append(current)
    return [tuple(p.strip().split(" ", 1)) for p in parts if p.strip()]


def _profile_sql() -> str:
    from merchantlens.sources.tables import SCHEMAS, TABLES

    selects = []
    for table, ddl in ((t, SCHEMAS[t]) for t in TABLES):
        for name, kind in _ddl_columns(ddl):
            blank = f"count(*) FILTER (WHERE trim({name}) = '')" if kind == "string" else "0"
            selects.append(
                f"SELECT '{table}' AS \"table\", '{name}' AS \"column\", count(*) AS n_rows, "
                f"count(*) FILTER (WHERE {name} IS NULL) AS n_null, {blank} AS n_blank, "
                f"count(DISTINCT {name}) AS n_distinct, "
                f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_exact_repeats "
                f"FROM {table}")
    return "\nUNION ALL\n".join(selects)


# Nulls, blanks, distinct values and repeated rows per column of every input table.
COLUMN_NULL_PROFILE_SQL = _profile_sql()

CAMPAIGN_UPLIFT_SQL = """
WITH arm AS (
  SELECT document, treatment, sent_at FROM messages WHERE treatment IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY document ORDER BY sent_at, message_id) = 1),
loan AS (
  SELECT a.document, sum(o.credit_amount) AS credit
  FROM arm a JOIN (SELECT DISTINCT * FROM credit_offers) o ON o.customer_document = a.document
   AND o.disbursed_at > a.sent_at AND o.disbursed_at <= a.sent_at + INTERVAL 90 DAY
  GROUP BY a.document),
t AS (
  SELECT treatment, count(*) AS n, count(l.document) AS b, coalesce(sum(credit), 0) AS credit
  FROM arm LEFT JOIN loan l USING (document) GROUP BY treatment),
c AS (SELECT t.*, k.n AS nc, k.b AS bc, (t.b + k.b) / (t.n + k.n) AS p
      FROM t LEFT JOIN t k ON k.treatment = 'control' AND t.treatment <> 'control')
SELECT treatment, n AS n_documents, b AS n_borrowers, b / n AS borrower_share, credit AS credit_total,
       b / n - bc / nc AS uplift,
       CASE WHEN p > 0 AND p < 1 THEN (b / n - bc / nc) / sqrt(p * (1 - p) * (1 / n + 1 / nc)) END AS z
FROM c
"""

LATE_SHARE_BY_LOAN_AGE_SQL = """
WITH m AS (SELECT document, date_trunc('month', reference_month)::DATE AS month, working_capital_taken AS taken, is_over30 FROM merchant_months),
v AS (SELECT document, min(month) AS vintage FROM m WHERE taken > 0 GROUP BY document),
size AS (SELECT vintage, count(*) AS n_borrowers FROM v GROUP BY vintage),
o AS (SELECT vintage, document, date_diff('month', vintage, month) AS age, is_over30
      FROM m JOIN v USING (document) WHERE month >= vintage AND is_over30 IS NOT NULL),
f AS (SELECT vintage, document, min(age) AS first_late FROM o WHERE is_over30 = 1 GROUP BY ALL),
a AS (SELECT vintage, age, count(DISTINCT document) AS n_observed,
             count(DISTINCT document) FILTER (WHERE is_over30 = 1) AS n_late FROM o GROUP BY ALL),
e AS (SELECT a.vintage, a.age, count(f.document) AS n_ever_late
      FROM a LEFT JOIN f ON f.vintage = a.vintage AND f.first_late <= a.age GROUP BY ALL)
SELECT vintage, age, n_borrowers, n_observed, n_late, n_late / n_observed AS share_late, n_ever_late,
       n_ever_late / n_borrowers AS share_ever_late
FROM a JOIN e USING (vintage, age) JOIN size USING (vintage)
"""
