"""Reference SQL (DuckDB) for the repair jobs; see ``sql_common``."""

from .sql_common import CURRENT_LINES_CTE, canonical_nif, current_rows_cte, parse_amount, parse_date

_AG = """ag AS (SELECT n_proj, CASE WHEN min(agencia) = max(agencia) THEN min(agencia) END AS agencia
       FROM applications GROUP BY n_proj)"""


def _fixed(col: str, alias: str = "") -> str:
    a = f"{alias}." if alias else ""
    c = f"{a}{col}"
    if col == "poc_data":
        inner = f"replace(CASE WHEN {c} = '10-04-215' THEN '10-04-2015' ELSE {c} END, '/', '-')"
    elif col == "quit_data":
        inner = (f"replace(CASE WHEN {c} = '04-04-207' THEN '04-04-2007' WHEN {c} = '201901-28' "
                 f"THEN '2019-01-28' ELSE {c} END, '/', '-')")
    else:
        return c
    return f"(CASE WHEN ag.agencia = 'iapmei' THEN {inner} ELSE {c} END)"


NORMALIZE_DATES_SQL = f"""
WITH {_AG}
SELECT l.n_proj, l.fase, l.n_doc, l.n_linha,
  {parse_date(_fixed('doc_data', 'l'))} AS doc_date, {parse_date(_fixed('poc_data', 'l'))} AS booking_date,
  {parse_date(_fixed('quit_data', 'l'))} AS receipt_date, {parse_date(_fixed('pg_data', 'l'))} AS pay_date
FROM invoice_lines l LEFT JOIN ag ON l.n_proj = ag.n_proj
"""

CHECK_PARSEABLE_SQL = f"""
WITH {_AG},
l AS (SELECT l.*, ag.agencia FROM invoice_lines l LEFT JOIN ag ON l.n_proj = ag.n_proj)
SELECT DISTINCT * FROM (
  SELECT n_proj, fase, n_doc, n_linha, 'doc_data' AS column_name, doc_data AS raw FROM l
    WHERE doc_data IS NOT NULL AND {parse_date('doc_data')} IS NULL
  UNION ALL
  SELECT n_proj, fase, n_doc, n_linha, 'poc_data', poc_data FROM l LEFT JOIN ag USING (n_proj)
    WHERE poc_data IS NOT NULL AND {parse_date(_fixed('poc_data'))} IS NULL
  UNION ALL
  SELECT n_proj, fase, n_doc, n_linha, 'quit_data', quit_data FROM l LEFT JOIN ag USING (n_proj)
    WHERE quit_data IS NOT NULL AND {parse_date(_fixed('quit_data'))} IS NULL
  UNION ALL
  SELECT n_proj, fase, n_doc, n_linha, 'pg_data', pg_data FROM l
    WHERE pg_data IS NOT NULL AND {parse_date('pg_data')} IS NULL
  UNION ALL
  SELECT n_proj, fase, n_doc, n_linha, 'pg_valor_doc', pg_valor_doc FROM l
    WHERE pg_valor_doc IS NOT NULL AND {parse_amount('pg_valor_doc')} IS NULL
)
"""

NORMALIZE_AMOUNTS_SQL = f"""
SELECT n_proj, fase, n_doc, n_linha, pg_valor_doc, {parse_amount('pg_valor_doc')} AS valor,
  CAST({parse_amount('pg_valor_doc')} IS NOT NULL AS INTEGER) AS ok
FROM invoice_lines WHERE pg_valor_doc IS NOT NULL
"""

_DATED = CURRENT_LINES_CTE + f""",
{_AG},
claims AS (
  SELECT n_proj, n_doc AS ppi, {parse_date('evt_data')} AS claim_date FROM (
    SELECT *, row_number() OVER (PARTITION BY n_proj, n_doc ORDER BY n_linha DESC) AS rn FROM claim_events
  ) WHERE rn = 1
),
t AS (
  SELECT c.*, COALESCE(c.doc_data, {_fixed('poc_data', 'c')}, c.pg_data) AS inv_txt,
    {_fixed('quit_data', 'c')} AS quit_fixed, {_fixed('poc_data', 'c')} AS poc_fixed
  FROM cur c LEFT JOIN ag ON c.n_proj = ag.n_proj
),
d AS (
  SELECT t.*, {parse_date('inv_txt')} AS data_fatura,
    {parse_date('COALESCE(pg_data, quit_fixed, poc_fixed, inv_txt)')} AS data_pagamento0
  FROM t
),
dated AS (
  SELECT d.*, COALESCE(claims.claim_date, d.data_fatura) AS data_ppi
  FROM d LEFT JOIN claims ON d.n_proj = claims.n_proj AND d.ppi = claims.ppi
),
app AS (SELECT n_proj, CASE WHEN min(parametros_ano_cand) = max(parametros_ano_cand)
          THEN min(parametros_ano_cand) END AS app
        FROM applications WHERE parametros_ano_cand IS NOT NULL GROUP BY n_proj),
rr AS (
  SELECT dated.*, app.app,
    CASE WHEN app.app IS NULL OR NOT (data_fatura > data_pagamento0 AND year(data_pagamento0) < app.app)
           OR data_fatura IS NULL OR data_pagamento0 IS NULL THEN 0
         WHEN app.app < 2020 AND app.app <= year(data_pagamento0) + 10 AND year(data_pagamento0) + 10 < 2020 THEN 1
         WHEN app.app = 2020 THEN 2
         WHEN year(data_fatura) >= app.app THEN 3
         ELSE 4 END AS regra
  FROM dated LEFT JOIN app ON dated.n_proj = app.n_proj
),
rep AS (
  SELECT rr.*, CASE WHEN regra = 0 THEN data_pagamento0 ELSE make_timestamp(
      CAST(CASE regra WHEN 1 THEN year(data_pagamento0) + 10 WHEN 3 THEN year(data_fatura) ELSE app END AS BIGINT),
      month(data_pagamento0),
      CASE WHEN month(data_pagamento0) = 2 AND day(data_pagamento0) = 29 THEN 28 ELSE day(data_pagamento0) END,
      hour(data_pagamento0), minute(data_pagamento0), CAST(second(data_pagamento0) AS DOUBLE)) END AS data_pagamento
  FROM rr
)
"""

DATE_FALLBACKS_SQL = _DATED + """
SELECT n_proj, n_doc, n_linha, data_fatura, data_pagamento0 AS data_pagamento, data_ppi FROM rep
"""

REPAIR_PAYMENT_YEAR_SQL = _DATED + """
SELECT n_proj, n_doc, n_linha, data_pagamento, regra FROM rep
"""

PAYMENT_DELAY_SQL = _DATED + """
SELECT n_proj, n_doc, n_linha,
  CAST(floor(date_diff('second', data_fatura, data_pagamento) / 86400.0) AS INTEGER) AS dias_pagamento
FROM rep
"""

_CONS = canonical_nif("consultora_nif")
INFER_CONSULTANT_SQL = CURRENT_LINES_CTE + "," + current_rows_cte("review_items", "items_cur") + f""",
{_AG},
it AS (SELECT DISTINCT n_proj, version, n_ordem, classe FROM items_cur WHERE n_ordem IS NOT NULL),
reg AS (SELECT DISTINCT {canonical_nif('nif')} AS nif FROM filings
        WHERE cae IN (69200, 70100, 70210, 70220, 73200, 74900, 82110, 82190, 82990)),
l AS (
  SELECT c.*, it.classe, ag.agencia FROM cur c
  LEFT JOIN it ON c.n_proj = it.n_proj AND c.version = it.version AND c.n_ordem = it.n_ordem
  LEFT JOIN ag ON c.n_proj = ag.n_proj
  WHERE c.n_proj NOT IN (SELECT n_proj FROM applications WHERE {_CONS} IS NOT NULL)
),
f AS (
  SELECT *, COALESCE(regexp_replace(poc_conta, '^\\s+|\\s+$', '', 'g') IN ('442', '622', '626', '661')
    AND ((agencia = 'iapmei' AND classe IN (220, 331, 332, 334, 999)) OR (agencia = 'aicep' AND classe IN (312, 352)))
    AND supplier_nif IN (SELECT nif FROM reg), false) AS hit
  FROM l
)
SELECT n_proj, n_doc, n_linha, CAST(hit AS INTEGER) AS consultor_imputado,
  CASE WHEN hit THEN supplier_nif END AS consultora_nif_imputada
FROM f
"""

INVOICE_LINES_INGEST_SQL = f"""
SELECT n_proj, fase, n_doc, n_linha, {canonical_nif('doc_nif')} AS doc_nif,
  {parse_date('doc_data')} AS doc_date, {parse_date('poc_data')} AS booking_date,
  {parse_date('quit_data')} AS receipt_date, {parse_date('pg_data')} AS pay_date,
  {parse_amount('pg_valor_doc')} AS pg_valor_doc_num,
  CAST((doc_data IS NULL OR {parse_date('doc_data')} IS NOT NULL)
   AND (poc_data IS NULL OR {parse_date('poc_data')} IS NOT NULL)
   AND (quit_data IS NULL OR {parse_date('quit_data')} IS NOT NULL)
   AND (pg_data IS NULL OR {parse_date('pg_data')} IS NOT NULL)
   AND (pg_valor_doc IS NULL OR {parse_amount('pg_valor_doc')} IS NOT NULL) AS INTEGER) AS parse_ok
FROM invoice_lines
"""
