"""Reference SQL (DuckDB) for the version-selection jobs; see ``sql_common``."""

from .sql_common import CURRENT_LINES_CTE, parse_date, strip_ws, version_cols

VALID_INVOICES_SQL = """
SELECT n_proj, fase, n_doc, n_linha, c_an, tipo FROM invoice_lines
WHERE c_an IS DISTINCT FROM 'X' AND tipo IN ('FT', 'VE', 'CL')
"""

CURRENT_INVOICE_LINES_SQL = CURRENT_LINES_CTE + """
SELECT n_proj, fase, version, n_doc, n_linha, ppi, n_ordem, tipo, doc_nif, desp_eleg, an_eleg_v, an_eleg_e
FROM cur
"""

LATEST_VERSION_SQL = f"""
WITH v AS (
  SELECT *, CAST({strip_ws('n_doc')} AS INTEGER) AS version FROM review_items
  WHERE regexp_full_match({strip_ws('n_doc')}, '[0-9]+')
)
SELECT n_proj, fase, version, n_ordem, classe
FROM (SELECT *, max(version) OVER (PARTITION BY n_proj, fase) AS mv FROM v)
WHERE version = mv
"""

LATEST_REVISION_SQL = f"""
WITH v AS (
  SELECT *, {version_cols()} FROM review_items
  WHERE fase = 'APPI' AND regexp_full_match(n_doc, '[0-9]+(_[0-9]+)?')
)
SELECT n_proj, version, minor, n_ordem, classe
FROM (SELECT *, rank() OVER (PARTITION BY n_proj ORDER BY version DESC, minor DESC) AS rk FROM v)
WHERE rk = 1
"""

CLOSING_SUPERSEDES_SQL = """
SELECT n_proj, fase, n_doc, n_ordem, classe FROM review_items
WHERE fase = 'FACIE'
   OR (fase = 'APPI' AND n_proj NOT IN (SELECT n_proj FROM review_items WHERE fase = 'FACIE'))
"""

EXCLUDE_CLOSED_SQL = """
SELECT n_proj, n_doc, n_linha, desp_eleg FROM invoice_lines
WHERE fase = 'APPI' AND n_proj NOT IN (SELECT n_proj FROM invoice_lines WHERE fase = 'FACIE')
"""

LATEST_ASSESSMENT_SQL = """
SELECT sgo_nproj AS n_proj, n_doc, pontuacao, crit_a, crit_b, crit_c, crit_d
FROM (
  SELECT *, row_number() OVER (PARTITION BY sgo_nproj ORDER BY n_doc DESC) AS rn
  FROM assessments WHERE parecer = 'E'
) WHERE rn = 1
"""

LATEST_CLAIM_EVENT_SQL = f"""
SELECT n_proj, n_doc, n_linha, {parse_date('evt_data')} AS claim_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY n_proj, n_doc ORDER BY n_linha DESC) AS rn
  FROM claim_events
) WHERE rn = 1
"""

DISTINCT_CLAIM_EVENTS_SQL = "SELECT DISTINCT * FROM claim_events"

SINGLE_OCCURRENCE_APPLICATIONS_SQL = """
SELECT * EXCLUDE (n) FROM (
  SELECT *, count(*) AS n FROM applications GROUP BY ALL
) WHERE n = 1
"""

FIRST_LINE_PER_SUPPLIER_SQL = CURRENT_LINES_CTE + """
SELECT supplier_nif, n_proj, n_linha, desp_eleg FROM (
  SELECT *, row_number() OVER (PARTITION BY supplier_nif ORDER BY n_proj, n_linha) AS rn
  FROM cur WHERE supplier_nif IS NOT NULL
) WHERE rn = 1
"""
