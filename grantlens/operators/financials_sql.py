"""Reference SQL (DuckDB) for the filing jobs; see ``sql_common``."""

from ..sources.schemas import RATIOS
from .sql_common import CURRENT_LINES_CTE, canonical_nif, parse_date, strip_ws


def _ratio(c: str) -> str:
    s = f"replace({strip_ws(c)}, ',', '.')"
    d = (f"(CASE WHEN regexp_full_match({s}, '[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?') "
         f"THEN TRY_CAST({s} AS DOUBLE) END)")
    return f"(CASE WHEN isfinite({d}) THEN {d} END)"


TYPED_FILINGS_SQL = f"""
SELECT {canonical_nif('nif')} AS nif, ano, cae, fonte, {', '.join(f'{_ratio(r)} AS {r}' for r in RATIOS)}
FROM (SELECT DISTINCT * FROM filings)
"""

_ANCHORS = f"""anchors AS (
  SELECT DISTINCT n_proj, {canonical_nif('promotor_nif')} AS nif, parametros_ano_cand AS anchor_year
  FROM applications
  WHERE {canonical_nif('promotor_nif')} IS NOT NULL AND parametros_ano_cand IS NOT NULL
),
f AS ({TYPED_FILINGS_SQL})"""

LAGGED_FILINGS_SQL = f"""
WITH {_ANCHORS}
SELECT a.n_proj, a.nif, a.anchor_year,
  f1.ano AS year_t1, f1.volume_negocios AS volume_negocios_t1, f1.ativo_total AS ativo_total_t1,
  f2.ano AS year_t2, f2.volume_negocios AS volume_negocios_t2, f2.ativo_total AS ativo_total_t2
FROM anchors a
LEFT JOIN f f1 ON a.nif = f1.nif AND f1.ano = a.anchor_year - 1
LEFT JOIN f f2 ON a.nif = f2.nif AND f2.ano = a.anchor_year - 2
"""

ASOF_FILINGS_SQL = f"""
WITH {_ANCHORS},
m AS (
  SELECT a.n_proj, a.nif, a.anchor_year,
    (SELECT max(ano) FROM f WHERE f.nif = a.nif AND f.ano <= a.anchor_year - 1) AS y1,
    (SELECT max(ano) FROM f WHERE f.nif = a.nif AND f.ano <= a.anchor_year - 2) AS y2
  FROM anchors a
)
SELECT m.n_proj, m.nif, m.anchor_year,
  m.y1 AS year_t1, f1.volume_negocios AS volume_negocios_t1, f1.ativo_total AS ativo_total_t1,
  m.y2 AS year_t2, f2.volume_negocios AS volume_negocios_t2, f2.ativo_total AS ativo_total_t2
FROM m LEFT JOIN f f1 ON m.nif = f1.nif AND f1.ano = m.y1
LEFT JOIN f f2 ON m.nif = f2.nif AND f2.ano = m.y2
"""

MISSING_FILING_FLAGS_SQL = f"""
WITH r AS (
  SELECT n_proj, 'applicant' AS role, {canonical_nif('promotor_nif')} AS nif, parametros_ano_cand AS anchor_year
  FROM applications
  UNION
  SELECT n_proj, 'consultant', {canonical_nif('consultora_nif')}, parametros_ano_cand FROM applications
),
y AS (SELECT DISTINCT {canonical_nif('nif')} AS nif, ano FROM filings)
SELECT n_proj, role, nif, anchor_year,
  CAST(NOT EXISTS (SELECT 1 FROM y WHERE y.nif = r.nif AND y.ano = r.anchor_year - 1) AS INTEGER) AS falta_ies_t1,
  CAST(NOT EXISTS (SELECT 1 FROM y WHERE y.nif = r.nif AND y.ano = r.anchor_year - 2) AS INTEGER) AS falta_ies_t2
FROM r WHERE nif IS NOT NULL AND anchor_year IS NOT NULL
"""

SUPPLIER_AGE_SQL = CURRENT_LINES_CTE + f""",
fy AS (SELECT {canonical_nif('nif')} AS nif, min(ano) AS first_year FROM filings
       WHERE {canonical_nif('nif')} IS NOT NULL GROUP BY 1),
a AS (SELECT c.n_proj, c.n_doc, c.n_linha, year({parse_date('c.doc_data')}) - fy.first_year AS age
      FROM cur c LEFT JOIN fy ON c.supplier_nif = fy.nif)
SELECT n_proj, n_doc, n_linha, CAST(age AS INTEGER) AS anos_ate_fatura,
  CAST(age <= 3 AS INTEGER) AS fornc_menos_3_anos
FROM a
"""
