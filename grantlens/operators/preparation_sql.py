"""Reference SQL (DuckDB) for the preparation and profiling jobs; see ``sql_common``."""

from ..sources.schemas import SCHEMAS
from .sql_common import CURRENT_LINES_CTE, canonical_nif, current_rows_cte, nif_valid, parse_amount

_MONEY = ("doc_valor", "desp_valor", "desp_inv", "desp_eleg", "quit_eleg", "pg_valor")
_FILLED = ", ".join(f"COALESCE({c}, 0) AS {c}" for c in _MONEY) + f", COALESCE({parse_amount('pg_valor_doc')}, 0) AS pg_valor_doc"

FILL_KNOWN_ZERO_SQL = CURRENT_LINES_CTE + f"""
SELECT n_proj, n_doc, n_linha, {_FILLED} FROM cur
"""

_AMTS = (*_MONEY, "pg_valor_doc")
_NORM = "sqrt(" + " + ".join(f"CAST({c} AS DOUBLE) * CAST({c} AS DOUBLE)" for c in _AMTS) + ")"
L2_NORMALIZE_ROWS_SQL = CURRENT_LINES_CTE + f""",
z AS (SELECT n_proj, n_doc, n_linha, {_FILLED} FROM cur)
SELECT n_proj, n_doc, n_linha,
  {", ".join(f"CASE WHEN {_NORM} = 0 THEN 0.0 ELSE CAST({c} AS DOUBLE) / {_NORM} END AS {c}" for c in _AMTS)}
FROM z
"""

_LAG = f"""
WITH anchors AS (
  SELECT DISTINCT n_proj, {canonical_nif('promotor_nif')} AS nif, parametros_ano_cand AS anchor_year
  FROM applications WHERE {canonical_nif('promotor_nif')} IS NOT NULL AND parametros_ano_cand IS NOT NULL
),
f AS (
  SELECT DISTINCT {canonical_nif('nif')} AS nif, ano,
    (CASE WHEN isfinite(TRY_CAST(CASE WHEN regexp_full_match(replace(regexp_replace(volume_negocios, '^\\s+|\\s+$', '', 'g'), ',', '.'), '[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN replace(regexp_replace(volume_negocios, '^\\s+|\\s+$', '', 'g'), ',', '.') END AS DOUBLE)) THEN TRY_CAST(replace(regexp_replace(volume_negocios, '^\\s+|\\s+$', '', 'g'), ',', '.') AS DOUBLE) END) AS vn,
    (CASE WHEN isfinite(TRY_CAST(CASE WHEN regexp_full_match(replace(regexp_replace(ativo_total, '^\\s+|\\s+$', '', 'g'), ',', '.'), '[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN replace(regexp_replace(ativo_total, '^\\s+|\\s+$', '', 'g'), ',', '.') END AS DOUBLE)) THEN TRY_CAST(replace(regexp_replace(ativo_total, '^\\s+|\\s+$', '', 'g'), ',', '.') AS DOUBLE) END) AS at
  FROM filings
),
lag AS (
  SELECT a.*, f1.ano AS year_t1, f1.vn AS volume_negocios_t1, f1.at AS ativo_total_t1,
    f2.ano AS year_t2, f2.vn AS volume_negocios_t2, f2.at AS ativo_total_t2
  FROM anchors a LEFT JOIN f f1 ON a.nif = f1.nif AND f1.ano = a.anchor_year - 1
  LEFT JOIN f f2 ON a.nif = f2.nif AND f2.ano = a.anchor_year - 2
),
d AS (SELECT DISTINCT * FROM applications),
age AS (
  SELECT n_proj, CASE WHEN count(*) = 1 THEN any_value(parametros_ano_cand - year(CASE WHEN promotor_dt_inicio_act IS NOT NULL
    THEN least(COALESCE(promotor_dt_const, promotor_dt_inicio_act), promotor_dt_inicio_act) END)) END AS idade
  FROM d GROUP BY n_proj
),
m AS (
  SELECT lag.*, COALESCE({nif_valid('lag.nif')} = 0 OR year_t1 IS NULL OR year_t2 IS NULL OR age.idade <= 0, false) AS mask
  FROM lag LEFT JOIN age ON lag.n_proj = age.n_proj
)"""

_VALS = ("volume_negocios_t1", "ativo_total_t1", "volume_negocios_t2", "ativo_total_t2")

IMPUTE_MIN_MINUS_MEAN_SQL = _LAG + """,
s AS (SELECT """ + ", ".join(f"min({c}) - avg({c}) AS f_{c}" for c in _VALS) + """ FROM m)
SELECT n_proj, nif, anchor_year,
  CASE WHEN year_t1 IS NULL AND mask THEN 0 ELSE year_t1 END AS year_t1,
  CASE WHEN volume_negocios_t1 IS NULL AND mask THEN s.f_volume_negocios_t1 ELSE volume_negocios_t1 END AS volume_negocios_t1,
  CASE WHEN ativo_total_t1 IS NULL AND mask THEN s.f_ativo_total_t1 ELSE ativo_total_t1 END AS ativo_total_t1,
  CASE WHEN year_t2 IS NULL AND mask THEN 0 ELSE year_t2 END AS year_t2,
  CASE WHEN volume_negocios_t2 IS NULL AND mask THEN s.f_volume_negocios_t2 ELSE volume_negocios_t2 END AS volume_negocios_t2,
  CASE WHEN ativo_total_t2 IS NULL AND mask THEN s.f_ativo_total_t2 ELSE ativo_total_t2 END AS ativo_total_t2
FROM m, s
"""

IMPUTE_ZERO_SQL = _LAG + """
SELECT n_proj, nif, anchor_year,
  CASE WHEN year_t1 IS NULL AND mask THEN 0 ELSE year_t1 END AS year_t1,
  CASE WHEN volume_negocios_t1 IS NULL AND mask THEN 0 ELSE volume_negocios_t1 END AS volume_negocios_t1,
  CASE WHEN ativo_total_t1 IS NULL AND mask THEN 0 ELSE ativo_total_t1 END AS ativo_total_t1,
  CASE WHEN year_t2 IS NULL AND mask THEN 0 ELSE year_t2 END AS year_t2,
  CASE WHEN volume_negocios_t2 IS NULL AND mask THEN 0 ELSE volume_negocios_t2 END AS volume_negocios_t2,
  CASE WHEN ativo_total_t2 IS NULL AND mask THEN 0 ELSE ativo_total_t2 END AS ativo_total_t2
FROM m
"""


def _fill_sql(table: str) -> str:
    cols = [f.name for f in SCHEMAS[table].fields]
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(\"{c}\") AS non_null, count(*) AS rows FROM {table}" for c in cols
    )
    return f"SELECT column_name, non_null, rows, CAST(20 * non_null >= 19 * rows AS INTEGER) AS kept FROM ({parts})"


DROP_SPARSE_COLUMNS_SQL = _fill_sql("invoice_lines")

_APP_COLS = [f.name for f in SCHEMAS["applications"].fields]
COMPLETE_CASES_SQL = f"""
WITH k AS ({_fill_sql('applications')}),
kk AS (SELECT {", ".join(f"max(CASE WHEN column_name = '{c}' THEN kept END) AS k_{c}" for c in _APP_COLS)} FROM k)
SELECT a.n_proj FROM applications a, kk
WHERE {" AND ".join(f"(kk.k_{c} = 0 OR a.\"{c}\" IS NOT NULL)" for c in _APP_COLS)}
"""

_POP = CURRENT_LINES_CTE + "," + current_rows_cte("review_items", "items_cur") + """,
it AS (SELECT DISTINCT n_proj, version, n_ordem, classe FROM items_cur WHERE n_ordem IS NOT NULL),
ok AS (SELECT DISTINCT sgo_nproj AS n_proj FROM assessments WHERE parecer = 'E'),
pop AS (
  SELECT c.*, it.classe FROM cur c
  LEFT JOIN it ON c.n_proj = it.n_proj AND c.version = it.version AND c.n_ordem = it.n_ordem
  WHERE c.n_proj IN (SELECT n_proj FROM ok) AND (c.amostra IS NOT NULL OR c.an_vd_v IS NOT NULL)
    AND it.classe IS DISTINCT FROM 999
)
"""

MODEL_POPULATION_SQL = _POP + "SELECT n_proj, n_doc, n_linha, classe FROM pop"

CLASS_BALANCE_SQL = _POP + """
SELECT 'inelegibilidades' AS dataset,
  CASE WHEN desp_eleg IS NOT NULL AND an_eleg_v IS NOT NULL AND desp_eleg > an_eleg_v THEN 1
       WHEN an_eleg_v IS NULL AND desp_eleg IS NOT NULL AND an_eleg_e IN ('N', '?') THEN 1 ELSE 0 END AS label,
  count(*) AS n
FROM pop GROUP BY 2
UNION ALL
SELECT 'anulacoes', target, count(*) FROM cancellation_features GROUP BY 2
"""

ATTACH_TEXT_FEATURES_SQL = CURRENT_LINES_CTE + """
SELECT c.n_proj, c.n_doc, c.n_linha, f.txt_n_palavras, f.txt_n_frases, f.txt_prop_termos_tecnicos,
  f.txt_sentimento, f.txt_idioma
FROM cur c LEFT JOIN cancellation_features f ON c.n_proj = f.n_proj
"""

REPEATED_LINE_KEYS_SQL = """
SELECT n_proj, fase, n_doc, n_linha, count(*) AS n FROM invoice_lines
GROUP BY n_proj, fase, n_doc, n_linha HAVING count(*) > 1
"""

_IL = [f.name for f in SCHEMAS["invoice_lines"].fields]
NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count(\"{c}\") AS nulls, count(*) AS rows FROM invoice_lines"
    for c in _IL
)

_NUM = ["n_linha", "ppi", "n_ordem", "doc_valor", "desp_valor", "desp_inv", "desp_eleg", "quit_eleg", "pg_valor",
        "an_eleg_v"]
_PCTS = (2, 5, 25, 50, 75, 95, 98)
NUMERIC_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp(CAST({c} AS DOUBLE)) END AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max, "
    + ", ".join(f"quantile_cont(CAST({c} AS DOUBLE), {p / 100}) AS p{p}" for p in _PCTS)
    + " FROM invoice_lines"
    for c in _NUM
)

_TYPES = {f.name: f.dataType.simpleString().lower() for f in SCHEMAS["invoice_lines"].fields}
COMPLETENESS_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{_TYPES[c]}' AS data_type, count(\"{c}\") AS non_null, "
    f"count(*) - count(\"{c}\") AS nulls, count(\"{c}\") * 100.0 / count(*) AS pct_non_null, "
    f"(count(*) - count(\"{c}\")) * 100.0 / count(*) AS pct_null, count(DISTINCT \"{c}\") AS n_distinct "
    f"FROM invoice_lines"
    for c in _IL
)

_VC = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(\"{c}\" AS VARCHAR) AS value FROM applications WHERE \"{c}\" IS NOT NULL"
    for c in _APP_COLS
)

VALUE_FREQUENCIES_SQL = f"""
WITH v AS ({_VC}),
c AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY 1, 2),
r AS (
  SELECT column_name, 'most' AS direction,
    row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "binary") AS rank, value, n FROM c
  UNION ALL
  SELECT column_name, 'least',
    row_number() OVER (PARTITION BY column_name ORDER BY n ASC, value COLLATE "binary"), value, n FROM c
)
SELECT column_name, direction, CAST(rank AS INTEGER) AS rank, value, n FROM r WHERE rank <= 20
"""

FREQUENCY_EXTREMES_SQL = f"""
WITH v AS ({_VC}),
c AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY 1, 2),
t AS (SELECT column_name, value, n, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "binary") AS rt,
        row_number() OVER (PARTITION BY column_name ORDER BY n ASC, value COLLATE "binary") AS rl FROM c),
names AS (SELECT unnest([{", ".join(f"'{c}'" for c in _APP_COLS)}]) AS column_name),
rows AS (SELECT count(*) AS total FROM applications)
SELECT names.column_name, top.value AS top_value, top.n AS top_n, top.n * 100.0 / rows.total AS top_pct,
  low.value AS low_value, low.n AS low_n, low.n * 100.0 / rows.total AS low_pct
FROM names CROSS JOIN rows
LEFT JOIN (SELECT * FROM t WHERE rt = 1) top ON names.column_name = top.column_name
LEFT JOIN (SELECT * FROM t WHERE rl = 1) low ON names.column_name = low.column_name
"""

PRUNING_REPORT_SQL = f"""
WITH k AS ({_fill_sql('applications')})
SELECT (SELECT count(*) FROM applications) AS rows_before, CAST({len(_APP_COLS)} AS INTEGER) AS cols_before,
  (SELECT count(*) FROM ({COMPLETE_CASES_SQL})) AS rows_after,
  CAST((SELECT sum(kept) FROM k) AS INTEGER) AS cols_after,
  COALESCE((SELECT list(column_name ORDER BY column_name COLLATE "binary") FROM k WHERE kept = 0), []) AS dropped_columns
"""
