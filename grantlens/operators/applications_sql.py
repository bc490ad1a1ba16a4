"""Reference SQL (DuckDB) for the application jobs; see ``sql_common``."""

from .sql_common import canonical_nif, nif_class, nif_valid, strip_ws

_ROW = " + ".join(f"COALESCE({c}, 0)" for c in ("val_p1", *[f"val_{i}" for i in range(8)]))


def _percentage(part: str) -> str:
    """Half-even percentage at two decimals, in whole cents."""
    a, b = f"CAST({part} * 1000000 AS HUGEINT)", "CAST((s1 + s2 + s4) * 100 AS HUGEINT)"
    return f"({a} // {b} + CASE WHEN 2 * ({a} % {b}) > {b} OR (2 * ({a} % {b}) = {b} AND {a} // {b} % 2 = 1) THEN 1 ELSE 0 END) / 100.0"


FUNDING_MIX_SQL = f"""
WITH r AS (SELECT n_proj, rubrica, {_ROW} AS soma FROM funding),
g AS (
  SELECT n_proj,
    sum(CASE WHEN rubrica = 1 THEN soma ELSE 0 END) AS s1,
    sum(CASE WHEN rubrica = 2 THEN soma ELSE 0 END) AS s2,
    sum(CASE WHEN rubrica = 4 THEN soma ELSE 0 END) AS s4
  FROM r GROUP BY n_proj
)
SELECT n_proj,
  CASE WHEN s1 + s2 + s4 = 0 THEN 0.0 ELSE {_percentage('s1')} END AS perc_capitais_proprios,
  CASE WHEN s1 + s2 + s4 = 0 THEN 0.0 ELSE {_percentage('s2')} END AS perc_autofinanciamento,
  CASE WHEN s1 + s2 + s4 = 0 THEN 0.0 ELSE {_percentage('s4')} END AS perc_financiamento
FROM g
"""

ACTIVITY_LOOKUP_SQL = """
SELECT a.n_proj, a.cae, a.perc, g.grupo, g.nome_grupo
FROM project_activities a LEFT JOIN activity_groups g ON a.cae = g.codigo
"""

_TOP = """top AS (
  SELECT a.n_proj, a.cae, g.grupo, g.nome_grupo FROM project_activities a
  JOIN (SELECT n_proj, max(perc) AS mp FROM project_activities GROUP BY n_proj) m
    ON a.n_proj = m.n_proj AND a.perc = m.mp
  LEFT JOIN activity_groups g ON a.cae = g.codigo
)"""

PRINCIPAL_ACTIVITY_SQL = f"""
WITH {_TOP}
SELECT n_proj, grupo, nome_grupo, CASE WHEN grupo >= 37 THEN 'servicos' ELSE 'industria' END AS tipo_cae
FROM (
  SELECT *, row_number() OVER (PARTITION BY n_proj ORDER BY length(nome_grupo) DESC, grupo) AS rn
  FROM top WHERE grupo IS NOT NULL
) WHERE rn = 1
"""

ACTIVITY_TIE_STATS_SQL = f"""
WITH {_TOP},
k AS (SELECT n_proj, count(DISTINCT grupo) AS n_groups FROM top WHERE grupo IS NOT NULL GROUP BY n_proj),
h AS (SELECT n_groups, count(*) AS n_projects FROM k GROUP BY n_groups)
SELECT n_groups, n_projects, n_projects * 100.0 / sum(n_projects) OVER () AS pct_projects FROM h
"""

MISSING_ACTIVITY_GROUPS_SQL = f"""
WITH {_TOP}
SELECT DISTINCT n_proj, cae FROM top
WHERE cae IS NOT NULL AND cae NOT IN (SELECT codigo FROM activity_groups)
"""

SHAREHOLDER_FEATURES_SQL = f"""
WITH s AS (SELECT n_proj, {canonical_nif('nif')} AS nif FROM shareholders),
r AS (SELECT nif, CAST(count(DISTINCT n_proj) > 1 AS INTEGER) AS shared FROM s WHERE nif IS NOT NULL GROUP BY nif)
SELECT s.n_proj, count(s.nif) AS socios, CAST(count(s.nif) > 0 AS INTEGER) AS apresenta_socios,
  COALESCE(max(r.shared), 0) AS pares_socios_dif_projs
FROM s LEFT JOIN r ON s.nif = r.nif GROUP BY s.n_proj
"""

DEFAULT_SOLE_OWNER_SQL = f"""
WITH s AS (SELECT n_proj, count({canonical_nif('nif')}) AS socios FROM shareholders GROUP BY n_proj),
a AS (SELECT DISTINCT n_proj, promotor_nat_jur FROM applications)
SELECT a.n_proj, a.promotor_nat_jur,
  CASE WHEN COALESCE(s.socios, 0) = 0 AND a.promotor_nat_jur IN (10, 15, 55) THEN 1 ELSE COALESCE(s.socios, 0) END
    AS socios
FROM a LEFT JOIN s ON a.n_proj = s.n_proj
"""

PRESENCE_PIVOT_SQL = """
WITH p AS (SELECT DISTINCT n_proj FROM typologies),
c AS (SELECT DISTINCT tipologia FROM typologies WHERE tipologia IS NOT NULL),
h AS (SELECT DISTINCT n_proj, tipologia FROM typologies WHERE tipologia IS NOT NULL AND "select" IS NOT NULL)
SELECT p.n_proj, c.tipologia, CAST(h.n_proj IS NOT NULL AS INTEGER) AS presente
FROM p CROSS JOIN c LEFT JOIN h ON p.n_proj = h.n_proj AND c.tipologia = h.tipologia
"""

_SIZE = """(CASE WHEN resumo_dimensao IS NULL THEN NULL WHEN resumo_dimensao = 1 THEN 'Micro'
  WHEN resumo_dimensao = 2 THEN 'Pequena' WHEN resumo_dimensao = 3 THEN 'Média'
  WHEN resumo_dimensao = 4 THEN 'Não PME' ELSE CAST(resumo_dimensao AS VARCHAR) END)"""

_AGE = """(parametros_ano_cand - year(CASE WHEN promotor_dt_inicio_act IS NOT NULL
  THEN least(COALESCE(promotor_dt_const, promotor_dt_inicio_act), promotor_dt_inicio_act) END))"""

COMPANY_PROFILE_SQL = f"""
SELECT n_proj, promotor_nif, {nif_valid(canonical_nif('promotor_nif'))} AS nif_prom_valido,
  CAST(COALESCE({strip_ws('consultora_nif')}, '') <> '' AS INTEGER) AS apresenta_consultora,
  {_SIZE} AS dimensao_emp, {_AGE} AS idade_empresa,
  CAST({_AGE} <= 3 AS INTEGER) AS menos_3_anos, CAST({_AGE} <= 4 AS INTEGER) AS menos_4_anos,
  CAST({_AGE} <= 0 AS INTEGER) AS sem_idade
FROM (SELECT DISTINCT * FROM applications)
"""

FILL_NULL_CATEGORY_SQL = f"""
SELECT n_proj, COALESCE(promotor_concelho_d, 'nulo') AS loc_investimento,
  COALESCE(resumo_concelho_d, 'nulo') AS loc_sede, COALESCE({_SIZE}, 'nulo') AS dimensao_emp
FROM (SELECT DISTINCT * FROM applications)
"""

ONE_HOT_SQL = f"""
WITH l AS (SELECT n_proj, {_SIZE} AS lab FROM applications),
p AS (SELECT DISTINCT n_proj FROM applications),
v AS (SELECT DISTINCT lab FROM l WHERE lab IS NOT NULL),
h AS (SELECT DISTINCT n_proj, lab FROM l WHERE lab IS NOT NULL)
SELECT p.n_proj, v.lab AS level, CAST(h.n_proj IS NOT NULL AS INTEGER) AS value
FROM p CROSS JOIN v LEFT JOIN h ON p.n_proj = h.n_proj AND v.lab = h.lab
"""

ORDINAL_ENCODE_SQL = """
SELECT value, CAST(CASE WHEN value IS NULL THEN -1 ELSE dense_rank() OVER (ORDER BY value COLLATE "binary") - 1 END AS INTEGER) AS code
FROM (SELECT DISTINCT promotor_concelho_d AS value FROM applications WHERE promotor_concelho_d IS NOT NULL)
UNION ALL
SELECT NULL, -1 FROM (SELECT 1 FROM applications WHERE promotor_concelho_d IS NULL LIMIT 1)
"""

_CAN = canonical_nif("raw")
TAX_ID_CHECK_SQL = f"""
WITH r AS (
  SELECT promotor_nif AS raw FROM applications UNION SELECT consultora_nif FROM applications
  UNION SELECT nif FROM shareholders UNION SELECT doc_nif FROM invoice_lines
)
SELECT raw, {_CAN} AS canonical, {nif_valid(_CAN)} AS valid,
  {nif_class(_CAN, 'singular')} AS singular, {nif_class(_CAN, 'estrangeiro')} AS estrangeiro,
  {nif_class(_CAN, 'coletivo')} AS coletivo, {nif_class(_CAN, 'outro')} AS outro
FROM r WHERE raw IS NOT NULL
"""

PROJECT_ATTRIBUTES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM applications),
one AS (
  SELECT n_proj, count(*) AS n, any_value({canonical_nif('promotor_nif')}) AS nif, any_value({_AGE}) AS age
  FROM d GROUP BY n_proj
),
ok AS (SELECT DISTINCT sgo_nproj AS n_proj FROM assessments WHERE parecer = 'E')
SELECT c.n_proj, c.target, CASE WHEN one.n = 1 THEN one.nif END AS promotor_nif,
  CAST(CASE WHEN one.n = 1 THEN one.age END AS INTEGER) AS idade_empresa,
  CAST(ok.n_proj IS NOT NULL AS INTEGER) AS aprovado
FROM cancellation_features c LEFT JOIN one ON c.n_proj = one.n_proj LEFT JOIN ok ON c.n_proj = ok.n_proj
"""
