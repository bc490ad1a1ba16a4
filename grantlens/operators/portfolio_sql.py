"""Reference SQL (DuckDB) for the figures across projects; see ``sql_common``."""

from .cleaning_sql import _DATED
from .invoices_sql import _LABEL
from .sql_common import CURRENT_LINES_CTE, canonical_nif, current_rows_cte, strip_ws, version_cols

LINKED_PROJECTS_SQL = CURRENT_LINES_CTE.replace("WITH ", "WITH RECURSIVE ", 1) + f""",
held AS (
  SELECT DISTINCT n_proj, {canonical_nif('nif')} AS party
  FROM (SELECT n_proj, promotor_nif AS nif FROM applications UNION ALL SELECT n_proj, nif FROM shareholders)
  WHERE {canonical_nif('nif')} IS NOT NULL
),
near AS (SELECT DISTINCT a.n_proj AS a, b.n_proj AS b FROM held a JOIN held b USING (party)),
reach AS (
  SELECT DISTINCT n_proj AS a, n_proj AS b FROM (SELECT n_proj FROM applications UNION ALL SELECT n_proj FROM shareholders)
  UNION
  SELECT reach.a, near.b FROM reach JOIN near ON reach.b = near.a
),
grp AS (SELECT a AS n_proj, min(b) AS group_id FROM reach GROUP BY a),
spend AS (SELECT n_proj, sum(desp_eleg) AS claimed FROM cur GROUP BY n_proj),
total AS (
  SELECT group_id, count(*) AS n_projects, COALESCE(sum(claimed), 0) AS claimed
  FROM grp LEFT JOIN spend USING (n_proj) GROUP BY group_id
),
people AS (SELECT group_id, count(DISTINCT party) AS n_parties FROM grp JOIN held USING (n_proj) GROUP BY group_id)
SELECT n_proj, group_id, n_projects, COALESCE(n_parties, 0) AS n_parties, claimed
FROM grp JOIN total USING (group_id) LEFT JOIN people USING (group_id)
"""

RELATED_SUPPLIERS_SQL = CURRENT_LINES_CTE + f""",
held AS (
  SELECT DISTINCT n_proj, {canonical_nif('nif')} AS party
  FROM (SELECT n_proj, promotor_nif AS nif FROM applications UNION ALL SELECT n_proj, nif FROM shareholders)
  WHERE {canonical_nif('nif')} IS NOT NULL
),
partner AS (SELECT DISTINCT a.party AS a, b.party AS b FROM held a JOIN held b ON a.n_proj = b.n_proj AND a.party <> b.party),
spend AS (SELECT n_proj, supplier_nif, count(*) AS n_lines, COALESCE(sum(desp_eleg), 0) AS claimed FROM cur GROUP BY ALL),
share AS (SELECT *, CAST(claimed AS DOUBLE) / CAST(NULLIF(sum(claimed) OVER (PARTITION BY n_proj), 0) AS DOUBLE) AS claimed_share FROM spend),
tie AS (
  SELECT n_proj, supplier_nif,
    CAST((n_proj, supplier_nif) IN (SELECT (n_proj, party) FROM held) AS INTEGER) AS direct,
    (SELECT count(*) FROM held JOIN partner ON b = party WHERE held.n_proj = share.n_proj AND a = share.supplier_nif) AS n_partners,
    n_lines, claimed, claimed_share
  FROM share WHERE supplier_nif IS NOT NULL
)
SELECT * FROM tie WHERE direct = 1 OR n_partners > 0
"""

SUPPLIER_TRACK_RECORD_SQL = _DATED + f""",
line AS (SELECT *, {_LABEL} AS bad FROM rep),
known AS (
  SELECT x.n_proj, x.n_doc, x.n_linha, count(y.n_proj) AS lines, COALESCE(sum(y.bad), 0) AS bad
  FROM line x LEFT JOIN line y ON x.supplier_nif = y.supplier_nif AND y.extraido_em < x.data_ppi
    AND (x.n_proj, x.n_doc, x.n_linha) <> (y.n_proj, y.n_doc, y.n_linha)
  WHERE x.supplier_nif IS NOT NULL AND x.data_ppi IS NOT NULL
  GROUP BY ALL
)
SELECT l.n_proj, l.n_doc, l.n_linha, k.lines AS known_lines, CAST(k.bad AS BIGINT) AS known_ineligible,
  CAST(k.bad AS DOUBLE) / NULLIF(k.lines, 0) AS known_share
FROM line l LEFT JOIN known k ON l.n_proj = k.n_proj AND l.n_doc = k.n_doc AND l.n_linha = k.n_linha
"""

REVIEW_CHANGES_SQL = f"""
WITH line AS (
  SELECT DISTINCT n_proj, fase, n_doc, n_linha, desp_eleg, an_eleg_v, an_eleg_e, {version_cols()}
  FROM invoice_lines WHERE fase IN ('APPI', 'FACIE') AND regexp_full_match(n_doc, '[0-9]+(_[0-9]+)?')
),
numbered AS (
  SELECT *, dense_rank() OVER (PARTITION BY n_proj ORDER BY fase, version, minor, n_doc) AS k FROM line
),
versions AS (SELECT DISTINCT n_proj, k, fase, n_doc FROM numbered),
pair AS (
  SELECT COALESCE(a.n_proj, b.n_proj) AS n_proj, COALESCE(a.k, b.k + 1) AS k, COALESCE(a.n_linha, b.n_linha) AS n_linha,
    CASE WHEN b.k IS NULL THEN 'added' WHEN a.k IS NULL THEN 'removed' ELSE 'changed' END AS change,
    b.desp_eleg AS claimed_before, a.desp_eleg AS claimed_after, b.an_eleg_v AS accepted_before,
    a.an_eleg_v AS accepted_after, b.an_eleg_e AS status_before, a.an_eleg_e AS status_after
  FROM numbered a FULL JOIN numbered b ON a.n_proj = b.n_proj AND a.k = b.k + 1 AND a.n_linha = b.n_linha
)
SELECT n_proj, fase, n_doc, n_linha, pair.* EXCLUDE (n_proj, k, n_linha)
FROM pair JOIN versions USING (n_proj, k)
WHERE k > 1 AND (change <> 'changed' OR claimed_before IS DISTINCT FROM claimed_after
  OR accepted_before IS DISTINCT FROM accepted_after OR status_before IS DISTINCT FROM status_after)
"""

INVESTMENT_EXECUTION_SQL = CURRENT_LINES_CTE + "," + current_rows_cte("review_headers", "headers") + """,
head AS (SELECT n_proj, min(n_doc) AS n_doc, arg_min(COALESCE(contexto_elegivel, -1), n_doc) AS approved FROM headers GROUP BY n_proj),
spend AS (SELECT n_proj, sum(desp_eleg) AS claimed, sum(an_eleg_v) AS accepted FROM cur GROUP BY n_proj)
SELECT n_proj, n_doc, NULLIF(approved, -1) AS investimento_elegivel_aprovado,
  COALESCE(claimed, 0) AS claimed, COALESCE(accepted, 0) AS accepted,
  CAST(COALESCE(claimed, 0) AS DOUBLE) / CAST(NULLIF(NULLIF(approved, -1), 0) AS DOUBLE) AS claimed_share,
  CAST(COALESCE(accepted, 0) AS DOUBLE) / CAST(NULLIF(NULLIF(approved, -1), 0) AS DOUBLE) AS accepted_share
FROM head LEFT JOIN spend USING (n_proj)
"""

DOUBLE_CLAIMED_INVOICES_SQL = CURRENT_LINES_CTE + """,
doc AS (
  SELECT DISTINCT n_proj, fase, n_doc, n_linha, NULLIF(upper(regexp_replace(fatura_num, '[\\s\\p{Z}]', '', 'g')), '') AS invoice_number
  FROM line_documents
),
claim AS (
  SELECT supplier_nif, invoice_number, n_proj, count(*) AS n_lines, COALESCE(sum(desp_eleg), 0) AS claimed
  FROM cur JOIN doc USING (n_proj, fase, n_doc, n_linha)
  WHERE supplier_nif IS NOT NULL AND invoice_number IS NOT NULL
  GROUP BY ALL
)
SELECT *, count(*) OVER w AS n_projects, sum(claimed) OVER w AS total_claimed
FROM claim WINDOW w AS (PARTITION BY supplier_nif, invoice_number)
QUALIFY count(*) OVER w > 1
"""

SPEND_REPORT_SQL = CURRENT_LINES_CTE + f""",
app AS (
  SELECT n_proj, CASE WHEN count(DISTINCT agencia) = 1 THEN min(agencia) END AS agencia,
    CASE WHEN count(DISTINCT parametros_ano_cand) = 1 THEN min(parametros_ano_cand) END AS ano,
    CASE WHEN count(DISTINCT promotor_concelho_d) = 1 THEN min(promotor_concelho_d) END AS concelho
  FROM applications GROUP BY n_proj
),
line AS (
  SELECT cur.n_proj, agencia, regiao, ano, COALESCE(desp_eleg, 0) AS claimed, COALESCE(an_eleg_v, 0) AS accepted,
    CASE WHEN {_LABEL} = 1 THEN COALESCE(desp_eleg, 0) ELSE 0 END AS ineligible
  FROM cur LEFT JOIN app ON cur.n_proj = app.n_proj
  LEFT JOIN regions r ON lower({strip_ws('app.concelho')}) = lower({strip_ws('r.concelho')})
)
SELECT 3 - grouping(agencia) - grouping(regiao) - grouping(ano) AS nivel, agencia, regiao, ano,
  count(DISTINCT n_proj) AS n_projects, count(*) AS n_lines, sum(claimed) AS claimed, sum(accepted) AS accepted,
  sum(ineligible) AS ineligible, CAST(sum(ineligible) AS DOUBLE) / CAST(NULLIF(sum(claimed), 0) AS DOUBLE) AS ineligible_share
FROM line GROUP BY ROLLUP (agencia, regiao, ano)
"""

AUDIT_SELECTION_SQL = CURRENT_LINES_CTE + """,
laid AS (
  SELECT n_proj, n_doc, n_linha, desp_eleg, sum(desp_eleg) OVER (ORDER BY n_proj, n_doc, n_linha) - desp_eleg AS start
  FROM cur WHERE desp_eleg > 0
),
drawn AS (SELECT *, CAST((start + desp_eleg + 50000) * 100 AS BIGINT) // 10000000 - CAST((start + 50000) * 100 AS BIGINT) // 10000000 AS hits FROM laid)
SELECT * FROM drawn WHERE hits > 0
"""
