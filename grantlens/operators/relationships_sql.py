"""Reference SQL (DuckDB) for the cross-role jobs; see ``sql_common``."""

from .sql_common import CURRENT_LINES_CTE, canonical_nif

_APPS = f""",
act AS (SELECT DISTINCT n_proj FROM cur),
cons AS (SELECT DISTINCT n_proj, {canonical_nif('consultora_nif')} AS nif FROM applications
         WHERE {canonical_nif('consultora_nif')} IS NOT NULL),
prom AS (SELECT DISTINCT n_proj, {canonical_nif('promotor_nif')} AS promotor_nif FROM applications
         WHERE {canonical_nif('promotor_nif')} IS NOT NULL)
"""

CONSULTANT_REACH_SQL = CURRENT_LINES_CTE + _APPS + """
SELECT nif AS consultora_nif, count(DISTINCT n_proj) AS consultora_em_quantos_projs
FROM cons WHERE n_proj IN (SELECT n_proj FROM act) GROUP BY nif
"""

APPLICANT_AS_CONSULTANT_SQL = CURRENT_LINES_CTE + _APPS + """,
r AS (SELECT nif, count(DISTINCT n_proj) AS n FROM cons WHERE n_proj IN (SELECT n_proj FROM act) GROUP BY nif)
SELECT p.n_proj, p.promotor_nif, COALESCE(r.n, 0) AS projs_prom_e_consult
FROM prom p LEFT JOIN r ON p.promotor_nif = r.nif
"""

APPLICANT_AS_SUPPLIER_SQL = CURRENT_LINES_CTE + _APPS + """,
r AS (SELECT supplier_nif, count(DISTINCT n_proj) AS n FROM cur WHERE supplier_nif IS NOT NULL GROUP BY 1)
SELECT p.n_proj, p.promotor_nif, COALESCE(r.n, 0) AS projs_prom_e_fornec
FROM prom p LEFT JOIN r ON p.promotor_nif = r.supplier_nif
"""

SUPPLIER_IS_SHAREHOLDER_SQL = CURRENT_LINES_CTE + f""",
sh AS (SELECT DISTINCT n_proj, {canonical_nif('nif')} AS nif FROM shareholders)
SELECT c.n_proj, c.n_doc, c.n_linha,
  CASE WHEN c.supplier_nif IS NULL THEN NULL
       WHEN EXISTS (SELECT 1 FROM sh WHERE sh.n_proj = c.n_proj AND sh.nif = c.supplier_nif) THEN 1 ELSE 0 END
    AS fornc_e_socio_proj
FROM cur c
"""

SUPPLIER_IS_CONSULTANT_SQL = CURRENT_LINES_CTE + _APPS + """
SELECT c.n_proj, c.n_doc, c.n_linha,
  CASE WHEN c.supplier_nif IS NULL OR NOT EXISTS (SELECT 1 FROM cons WHERE cons.n_proj = c.n_proj) THEN NULL
       WHEN EXISTS (SELECT 1 FROM cons WHERE cons.n_proj = c.n_proj AND cons.nif = c.supplier_nif) THEN 1
       ELSE 0 END AS fornc_e_consult_proj
FROM cur c
"""
