"""Declared schemas of the source tables, with a description of every field.

Sources are always read under these schemas, never with inference, so that a tax ID
stays text and a date typed by hand stays raw text until it is parsed. The
descriptions double as the field-metadata table of the data dictionary.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()

# Ratio columns of a company filing: 16 level ratios, then 8 history ratios.
LEVEL_RATIOS = (
    "n_trabalhadores", "volume_negocios", "ativo_total", "emprestimos_obtidos_passivo_cor",
    "emprestimos_obtidos_passivo_ncor", "autonomia_financeira", "ebitda_vn",
    "resultado_liquido_vn", "alavancagem_financeira", "vab_trabalhador", "liquidez_geral",
    "rentabilidade_capitais_proprios", "cmvmc_fornecedores", "cmvmc_inventario",
    "resultadoliquido_ativo", "clientes_vn",
)
HISTORY_RATIOS = ("crescimento_vn", "dsri", "aqi", "depi", "sgai", "lvgi", "tata", "mscore")
RATIOS = LEVEL_RATIOS + HISTORY_RATIOS

# The seven money columns of an invoice line.
LINE_AMOUNTS = ("doc_valor", "desp_valor", "desp_inv", "desp_eleg", "quit_eleg", "pg_valor", "pg_valor_doc")


def _f(name: str, dtype: T.DataType, doc: str, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable, metadata={"comment": doc})


SCHEMAS: dict[str, T.StructType] = {
    "applications": T.StructType([
        _f("n_proj", _L, "project number"),
        _f("agencia", _S, "funding agency (iapmei or aicep)"),
        _f("parametros_ano_cand", _I, "application year"),
        _f("promotor_nif", _S, "applicant tax ID"),
        _f("promotor_nat_jur", _I, "applicant legal form; 10, 15 and 55 are sole-owner forms"),
        _f("promotor_dt_inicio_act", _DATE, "applicant activity start"),
        _f("promotor_dt_const", _DATE, "applicant incorporation date"),
        _f("promotor_concelho_d", _S, "applicant municipality"),
        _f("consultora_nif", _S, "consultant tax ID, null when there is none"),
        _f("resumo_dimensao", _I, "company size code 1-4"),
        _f("resumo_concelho_d", _S, "municipality of the project summary"),
        _f("dadosprojecto_dt_inicio", _DATE, "planned project start"),
        _f("dadosprojecto_dt_fim", _DATE, "planned project end"),
        _f("dadosprojecto_designacao", _S, "project description"),
    ]),
    "funding": T.StructType([
        _f("n_proj", _L, "project number"),
        _f("rubrica", _I, "funding source code (1 equity, 2 self-financing, 4 financing)"),
        _f("rubrica_d", _S, "funding source name"),
        _f("perc", _D, "share of the source"),
        _f("val_p1", MONEY, "planned amount before the project"),
        *[_f(f"val_{i}", MONEY, f"planned amount in project period {i}") for i in range(8)],
    ]),
    "project_activities": T.StructType([
        _f("n_proj", _L, "project number"),
        _f("cae", _I, "five-digit activity code"),
        _f("cae_d", _S, "activity description"),
        _f("perc", _D, "weight of the activity in percent"),
    ]),
    "shareholders": T.StructType([
        _f("n_proj", _L, "project number"),
        _f("nif", _S, "shareholder tax ID"),
    ]),
    "typologies": T.StructType([
        _f("n_proj", _L, "project number"),
        _f("tipologia", _S, "typology code"),
        _f("select", _S, "selection mark (1, 0 or null)"),
    ]),
    "assessments": T.StructType([
        _f("sgo_nproj", _L, "project number"),
        _f("n_doc", _I, "assessment version"),
        _f("pontuacao", _D, "total score"),
        _f("crit_a", _D, "criterion A score"),
        _f("crit_b", _D, "criterion B score"),
        _f("crit_c", _D, "criterion C score"),
        _f("crit_d", _D, "criterion D score"),
        _f("parecer", _S, "opinion (E approved)"),
    ]),
    "claim_events": T.StructType([
        _f("n_proj", _L, "project number"),
        _f("n_doc", _I, "payment-claim number"),
        _f("n_linha", _I, "event number within the claim"),
        _f("evt_data", _S, "event date as typed"),
        _f("evt_tipo", _S, "event type"),
        _f("registado_em", _TS, "when the event was recorded"),
    ]),
    "review_items": T.StructType([
        _f("n_proj", _L, "project number"),
        _f("fase", _S, "review stage (APPI interim, FACIE closing)"),
        _f("n_doc", _S, "review version, major or major_minor"),
        _f("n_ordem", _I, "investment item number"),
        _f("classe", _I, "expense class (999 unclassified)"),
    ]),
    "invoice_lines": T.StructType([
        _f("n_proj", _L, "project number"),
        _f("fase", _S, "review stage (APPI interim, FACIE closing)"),
        _f("n_doc", _S, "review version, major or major_minor"),
        _f("n_linha", _I, "line number"),
        _f("c_an", _S, "annulment mark (X annulled)"),
        _f("ppi", _I, "payment-claim number"),
        _f("n_ordem", _I, "investment item number"),
        _f("tipo", _S, "document type (FT invoice, VE sale, CL credit, ...)"),
        _f("doc_data", _S, "invoice date as typed"),
        _f("doc_pais", _S, "supplier country"),
        _f("doc_nif", _S, "supplier tax ID"),
        _f("doc_valor", MONEY, "document amount"),
        _f("desp_valor", MONEY, "expense amount"),
        _f("desp_inv", MONEY, "investment amount"),
        _f("desp_eleg", MONEY, "claimed eligible amount"),
        _f("poc_data", _S, "booking date as typed"),
        _f("quit_data", _S, "receipt date as typed"),
        _f("quit_eleg", MONEY, "eligible receipt amount"),
        _f("pg_data", _S, "payment date as typed"),
        _f("pg_valor", MONEY, "payment amount"),
        _f("pg_valor_doc", _S, "payment amount as typed"),
        _f("cert_sn", _S, "certified (S/N)"),
        _f("amostra", _S, "set when the line was in the audit sample"),
        _f("an_eleg_e", _S, "review status (S, N, ?, P)"),
        _f("an_eleg_v", MONEY, "amount accepted by the reviewer"),
        _f("an_vd_v", _S, "sample type (A random, D other)"),
        _f("poc_conta", _S, "booking account"),
        _f("extraido_em", _TS, "when the version was extracted"),
    ]),
    "filings": T.StructType([
        _f("nif", _S, "filer tax ID"),
        _f("ano", _I, "filing year"),
        _f("cae", _I, "filer activity code"),
        _f("fonte", _S, "ENT company or ENI sole trader"),
        *[_f(r, _S, f"ratio {r} as typed") for r in RATIOS],
    ]),
    "activity_groups": T.StructType([
        _f("codigo", _I, "activity code"),
        _f("grupo", _I, "activity group (37 and above are services)"),
        _f("nome_grupo", _S, "activity group name"),
    ]),
    "cancellation_features": T.StructType([
        _f("n_proj", _L, "project number"),
        _f("target", _I, "1 when the project was cancelled"),
        _f("txt_n_palavras", _I, "words in the project description"),
        _f("txt_n_frases", _I, "sentences in the project description"),
        _f("txt_prop_termos_tecnicos", _D, "share of technical terms"),
        _f("txt_sentimento", _D, "sentiment score"),
        _f("txt_idioma", _S, "language"),
    ]),
}

SOURCE_TABLES = tuple(SCHEMAS)
