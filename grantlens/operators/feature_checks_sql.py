"""Reference SQL (DuckDB) for the checks of line features; see ``sql_common``."""

from ..sources.schemas import RATIOS
from .cleaning_sql import _DATED
from .financials_sql import SUPPLIER_AGE_SQL, TYPED_FILINGS_SQL
from .invoices_sql import _LABEL, SPEND_SHARES_SQL, SUPPLIER_LINE_COUNTS_SQL
from .preparation_sql import MODEL_POPULATION_SQL
from .sql_common import canonical_nif

_FILINGS = [(role, lag, f"{role}{lag}", nif, year) for role, nif, year in (
    ("prom", "party.prom", "rep.app"), ("consul", "party.consul", "year(data_ppi)"), ("fornec", "rep.supplier_nif", "year(data_ppi)")) for lag in (1, 2)]


def _one(c: str) -> str:
    return f"CASE WHEN count(DISTINCT {canonical_nif(c)}) = 1 THEN min({canonical_nif(c)}) END"


# One row for each line and feature; ``value`` is null where the line lacks it.
_VALUES = _DATED + f""",
filing AS ({TYPED_FILINGS_SQL}),
counts AS ({SUPPLIER_LINE_COUNTS_SQL}),
shares AS ({SPEND_SHARES_SQL}),
age AS ({SUPPLIER_AGE_SQL}),
document AS (SELECT DISTINCT n_proj, fase, n_doc, n_linha, desvio_preco, n_orcamentos, n_alertas FROM line_documents),
party AS (SELECT n_proj, {_one('promotor_nif')} AS prom, {_one('consultora_nif')} AS consul FROM applications GROUP BY n_proj),
wide AS (
  SELECT n_proj, n_doc, n_linha, rep.app AS ano, {_LABEL} AS bad, CAST(COLUMNS(['desvio_preco', 'n_orcamentos', 'n_alertas', 'anos_ate_fatura',
      'num_rubricas_fornec', 'num_rubricas_fornec_proj', 'num_rubricas_fornec_ppi', 'contrib_fornec_proj', 'contrib_fornec_ppi', 'contrib_linha_ppi']) AS DOUBLE),
    CAST(floor(date_diff('second', data_fatura, data_pagamento) / 86400.0) AS DOUBLE) AS dias_pagamento,
    {', '.join(f'{f}.{r} AS {role}_{r}_t{lag}' for role, lag, f, _, _ in _FILINGS for r in RATIOS)}
  FROM rep JOIN counts USING (n_proj, n_doc, n_linha) JOIN shares USING (n_proj, n_doc, n_linha) JOIN age USING (n_proj, n_doc, n_linha)
  LEFT JOIN document USING (n_proj, fase, n_doc, n_linha) LEFT JOIN party USING (n_proj)
  {' '.join(f'LEFT JOIN filing {f} ON {f}.nif = {nif} AND {f}.ano = {year} - {lag}' for _, lag, f, nif, year in _FILINGS)}
),
long AS (
  SELECT * REPLACE (CASE WHEN NOT isnan(value) THEN value END AS value)
  FROM (FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (n_proj, n_doc, n_linha, ano, bad)))))
)
"""

FEATURE_POWER_SQL = _VALUES + f""",
ranked AS (
  SELECT feature, bad, value, rank() OVER (PARTITION BY feature, value IS NULL ORDER BY value)
    + (count(*) OVER (PARTITION BY feature, value) - 1) / 2.0 AS place
  FROM long JOIN ({MODEL_POPULATION_SQL}) USING (n_proj, n_doc, n_linha)
),
total AS (
  SELECT feature, count(value) AS n_filled, count(*) AS n, count(value) FILTER (bad = 1) AS a, count(value) FILTER (bad = 0) AS b,
    sum(place) FILTER (bad = 1 AND value IS NOT NULL) AS places
  FROM ranked GROUP BY feature
)
SELECT feature, n_filled, 100.0 * (n - n_filled) / n AS pct_missing, (places - a * (a + 1) / 2) / NULLIF(a * b, 0) AS auc FROM total
"""

FEATURE_DRIFT_SQL = _VALUES + """,
side AS (
  SELECT feature, y.ano, value, l.ano = y.ano AS own
  FROM (SELECT DISTINCT ano FROM wide WHERE ano IS NOT NULL) y JOIN long l ON l.ano <= y.ano
),
placed AS (
  SELECT feature, ano, own, value, count(value) FILTER (own) OVER up / NULLIF(count(value) FILTER (own) OVER everything, 0)
    - count(value) FILTER (NOT own) OVER up / NULLIF(count(value) FILTER (NOT own) OVER everything, 0) AS gap
  FROM side WINDOW up AS (PARTITION BY feature, ano ORDER BY value NULLS LAST RANGE UNBOUNDED PRECEDING), everything AS (PARTITION BY feature, ano)
)
SELECT feature, ano, count(*) FILTER (own) AS n_lines, 100.0 * count(*) FILTER (own AND value IS NULL) / count(*) FILTER (own) AS pct_missing,
  100.0 * count(*) FILTER (NOT own AND value IS NULL) / NULLIF(count(*) FILTER (NOT own), 0) AS pct_missing_before, max(abs(gap)) AS distance
FROM placed GROUP BY feature, ano
"""
