"""Reference SQL (DuckDB) for the line-feature jobs; see ``sql_common``."""

from .sql_common import CURRENT_LINES_CTE, canonical_nif, current_rows_cte, nif_class, nif_valid

_SPEND = "COALESCE(desp_eleg, 0)"

_STATS_CTE = CURRENT_LINES_CTE + f""",
st AS (
  SELECT *,
    sum({_SPEND}) OVER (PARTITION BY n_proj) AS total_desp_eleg_proj,
    CASE WHEN ppi IS NOT NULL THEN sum({_SPEND}) OVER (PARTITION BY n_proj, ppi) END AS total_desp_eleg_ppi,
    CASE WHEN supplier_nif IS NOT NULL THEN sum({_SPEND}) OVER (PARTITION BY n_proj, supplier_nif) END
      AS total_desp_eleg_fornec_proj,
    CASE WHEN ppi IS NOT NULL AND supplier_nif IS NOT NULL
      THEN sum({_SPEND}) OVER (PARTITION BY n_proj, ppi, supplier_nif) END AS total_desp_eleg_fornec_ppi,
    CASE WHEN supplier_nif IS NOT NULL THEN sum({_SPEND}) OVER (PARTITION BY supplier_nif) END
      AS total_desp_eleg_fornec,
    CASE WHEN supplier_nif IS NOT NULL THEN count(*) OVER (PARTITION BY supplier_nif) END AS num_rubricas_fornec,
    CASE WHEN supplier_nif IS NOT NULL THEN count(*) OVER (PARTITION BY n_proj, supplier_nif) END
      AS num_rubricas_fornec_proj,
    CASE WHEN ppi IS NOT NULL AND supplier_nif IS NOT NULL
      THEN count(*) OVER (PARTITION BY n_proj, ppi, supplier_nif) END AS num_rubricas_fornec_ppi
  FROM cur
)
"""

SUPPLIER_LINE_COUNTS_SQL = _STATS_CTE + """
SELECT n_proj, n_doc, n_linha, num_rubricas_fornec, num_rubricas_fornec_proj, num_rubricas_fornec_ppi FROM st
"""

SPEND_TOTALS_SQL = _STATS_CTE + """
SELECT n_proj, n_doc, n_linha,
  CAST(total_desp_eleg_proj AS DECIMAL(28,2)) AS total_desp_eleg_proj,
  CAST(total_desp_eleg_ppi AS DECIMAL(28,2)) AS total_desp_eleg_ppi,
  CAST(total_desp_eleg_fornec_proj AS DECIMAL(28,2)) AS total_desp_eleg_fornec_proj,
  CAST(total_desp_eleg_fornec_ppi AS DECIMAL(28,2)) AS total_desp_eleg_fornec_ppi,
  CAST(total_desp_eleg_fornec AS DECIMAL(28,2)) AS total_desp_eleg_fornec
FROM st
"""

SPEND_SHARES_SQL = _STATS_CTE + f"""
SELECT n_proj, n_doc, n_linha,
  CAST(total_desp_eleg_fornec_proj AS DOUBLE) / CAST(NULLIF(total_desp_eleg_proj, 0) AS DOUBLE) AS contrib_fornec_proj,
  CAST(total_desp_eleg_fornec_ppi AS DOUBLE) / CAST(NULLIF(total_desp_eleg_ppi, 0) AS DOUBLE) AS contrib_fornec_ppi,
  CAST({_SPEND} AS DOUBLE) / CAST(NULLIF(total_desp_eleg_ppi, 0) AS DOUBLE) AS contrib_linha_ppi
FROM st
"""

_LABEL = """(CASE WHEN desp_eleg IS NOT NULL AND an_eleg_v IS NOT NULL AND desp_eleg > an_eleg_v THEN 1
  WHEN an_eleg_v IS NULL AND desp_eleg IS NOT NULL AND an_eleg_e IN ('N', '?') THEN 1 ELSE 0 END)"""

SUPPLIER_SHARE_INELIGIBLE_SQL = CURRENT_LINES_CTE + f""",
g AS (
  SELECT n_proj, supplier_nif, sum({_SPEND}) AS claimed, count(*) AS n_lines, sum({_LABEL}) AS n_inel
  FROM cur GROUP BY n_proj, supplier_nif
),
t AS (SELECT *, sum(claimed) OVER (PARTITION BY n_proj) AS total FROM g)
SELECT n_proj, supplier_nif, CAST(claimed AS DECIMAL(28,2)) AS claimed,
  CAST(claimed AS DOUBLE) / CAST(NULLIF(total, 0) AS DOUBLE) AS share,
  n_lines, CAST(n_inel AS BIGINT) AS n_ineligible
FROM t WHERE supplier_nif IS NOT NULL
"""

INELIGIBLE_LABEL_SQL = CURRENT_LINES_CTE + f"""
SELECT n_proj, n_doc, n_linha, {_LABEL} AS inelegivel FROM cur
"""

AUDIT_SAMPLE_FLAGS_SQL = CURRENT_LINES_CTE + """
SELECT n_proj, n_doc, n_linha, an_vd_v AS tipo_amostra,
  CAST(an_vd_v IS NOT NULL OR amostra IS NOT NULL AS INTEGER) AS amostra,
  CAST(an_vd_v IS NOT DISTINCT FROM 'A' AS INTEGER) AS amostra_aleatoria,
  CAST((an_vd_v IS NOT NULL AND an_vd_v IS DISTINCT FROM 'A') OR (an_vd_v IS NULL AND amostra IS NOT NULL)
       AS INTEGER) AS amostra_outra_razao
FROM cur
"""

_C = canonical_nif("doc_nif")
SUPPLIER_ORIGIN_SQL = CURRENT_LINES_CTE + f""",
p AS (SELECT DISTINCT doc_nif, doc_pais FROM cur WHERE doc_nif IS NOT NULL),
f AS (
  SELECT *,
    CASE WHEN doc_pais IS NULL OR regexp_replace(doc_pais, '^\\s+|\\s+$', '', 'g') = '' THEN NULL
         WHEN doc_pais = 'PT' THEN 1 ELSE 0 END AS fornec_pt,
    {nif_valid(_C)} AS v,
    {nif_class(_C, 'singular')} AS s, {nif_class(_C, 'coletivo')} AS c, {nif_class(_C, 'outro')} AS o
  FROM p
)
SELECT doc_nif, doc_pais, fornec_pt, 1 - fornec_pt AS tipo_fornec_estrangeiro,
  CASE WHEN 1 - fornec_pt = 1 THEN 1 ELSE v END AS nif_fornec_valido,
  CASE WHEN s IS NULL AND 1 - fornec_pt = 1 THEN 0 ELSE s END AS tipo_fornec_singular,
  CASE WHEN c IS NULL AND 1 - fornec_pt = 1 THEN 0 ELSE c END AS tipo_fornec_coletivo,
  CASE WHEN o IS NULL AND 1 - fornec_pt = 1 THEN 0 ELSE o END AS tipo_fornec_outro
FROM f
"""

CLOSING_FLAG_SQL = CURRENT_LINES_CTE + """
SELECT n_proj, n_doc, n_linha,
  CAST(n_proj IN (SELECT n_proj FROM invoice_lines WHERE fase = 'FACIE') AS INTEGER) AS em_encerramento
FROM cur
"""

_GROUPS = """CASE WHEN a.agencia IS NULL THEN NULL
  WHEN a.agencia = 'iapmei' AND classe IN (411, 412) THEN 'Construção / Remodelação de Edifícios'
  WHEN a.agencia = 'iapmei' AND classe IN (220, 320, 331, 332, 333, 334, 335)
    THEN 'Estudos, Diagnósticos, Licenças e Serviços de Engenharia'
  WHEN a.agencia = 'iapmei' AND classe = 110 THEN 'Máquinas e Equipamentos'
  WHEN a.agencia = 'iapmei' AND classe IN (120, 230) THEN 'Software e Equipamentos Informáticos'
  WHEN a.agencia = 'aicep' AND classe = 330 THEN 'Campanhas'
  WHEN a.agencia = 'aicep' AND classe = 130 THEN 'Contratacao de Técnicos'
  WHEN a.agencia = 'aicep' AND classe = 352 THEN 'Estudos e Diagnósticos'
  WHEN a.agencia = 'aicep' AND classe IN (211, 212, 221, 222, 231, 232) THEN 'Feiras e Exposicoes'
  WHEN a.agencia = 'aicep' AND classe IN (381, 382, 383) THEN 'Presença na Web'
  WHEN a.agencia = 'aicep' AND classe IN (311, 312, 313, 321, 322, 323, 324) THEN 'Prospeção'
  ELSE 'Outras Despesas' END"""

INVOICE_ENRICHMENT_SQL = CURRENT_LINES_CTE + "," + current_rows_cte("review_items", "items_cur") + f""",
it AS (SELECT DISTINCT n_proj, version, n_ordem, classe FROM items_cur WHERE n_ordem IS NOT NULL),
ag AS (SELECT n_proj, CASE WHEN min(agencia) = max(agencia) THEN min(agencia) END AS agencia
       FROM applications GROUP BY n_proj),
j AS (
  SELECT c.n_proj, c.n_doc, c.n_linha, c.n_ordem, it.classe
  FROM cur c LEFT JOIN it ON c.n_proj = it.n_proj AND c.version = it.version AND c.n_ordem = it.n_ordem
)
SELECT j.n_proj, j.n_doc, j.n_linha, j.n_ordem, j.classe, {_GROUPS} AS classe_grupo
FROM j LEFT JOIN ag a ON j.n_proj = a.n_proj
"""

SUPPLIER_REACH_SQL = CURRENT_LINES_CTE + """
SELECT supplier_nif, count(DISTINCT n_proj) AS projs_fornc_fornece,
  CAST(count(DISTINCT n_proj) = 1 AS INTEGER) AS fornc_so_fornece_este_proj
FROM cur WHERE supplier_nif IS NOT NULL GROUP BY supplier_nif
"""

SUPPLIER_PAIRS_SQL = CURRENT_LINES_CTE + """,
e AS (SELECT DISTINCT n_proj, supplier_nif FROM cur WHERE supplier_nif IS NOT NULL)
SELECT a.supplier_nif AS supplier_a, b.supplier_nif AS supplier_b, count(*) AS n_projects
FROM e a JOIN e b ON a.n_proj = b.n_proj AND a.supplier_nif <> b.supplier_nif
GROUP BY 1, 2
"""

REPEATED_PAIR_FLAG_SQL = CURRENT_LINES_CTE + """,
e AS (SELECT DISTINCT n_proj, supplier_nif FROM cur WHERE supplier_nif IS NOT NULL),
pairs AS (
  SELECT a.supplier_nif AS s, b.supplier_nif AS t, count(*) AS n
  FROM e a JOIN e b ON a.n_proj = b.n_proj AND a.supplier_nif <> b.supplier_nif GROUP BY 1, 2
),
agg AS (SELECT s, max(CAST(n > 1 AS INTEGER)) AS anyf, arg_min(CAST(n > 1 AS INTEGER), t) AS firstf
        FROM pairs GROUP BY s)
SELECT DISTINCT e.supplier_nif, COALESCE(agg.anyf, 0) AS pares_fornc_dif_projs,
  COALESCE(agg.firstf, 0) AS first_partner_flag
FROM e LEFT JOIN agg ON e.supplier_nif = agg.s
"""
