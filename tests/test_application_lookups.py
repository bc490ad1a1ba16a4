"""Export flags and regions against plain SQL over the same tables."""

from __future__ import annotations

from grantlens import jobs

from .compare import diff, duck_connection


def test_export_flag_and_regions(spark, sf0001):
    con = duck_connection(sf0001)
    assert diff(jobs.export_flag(spark, sf0001), con, f"""
        SELECT n_proj, CAST(coalesce(sum(vendas_pre), 0) > 0 AS INT) AS vendas_merc_ext_sup_0_pre_proj
        FROM read_parquet('{sf0001}/export_sales.parquet') GROUP BY n_proj""") is None
    assert diff(jobs.region_lookup(spark, sf0001), con, f"""
        WITH r AS (SELECT lower(trim(concelho)) AS k, min(regiao) AS regiao FROM read_parquet('{sf0001}/regions.parquet') GROUP BY 1)
        SELECT n_proj, promotor_concelho_d, i.regiao AS regiao_investimento, resumo_concelho_d, s.regiao AS regiao_sede
        FROM applications LEFT JOIN r i ON lower(trim(promotor_concelho_d)) = i.k
        LEFT JOIN r s ON lower(trim(resumo_concelho_d)) = s.k""") is None
