"""Shared fragments of the reference SQL (DuckDB dialect) that states what jobs return.

Each ``*_SQL`` constant in the ``*_sql`` modules is a standalone query over the source
tables registered as views under their own names; the tests run it in DuckDB and
compare it with the Spark job. The fragments here mirror the column rules of
``grantlens.functions``.
"""

from __future__ import annotations


def strip_ws(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def canonical_nif(x: str) -> str:
    """Trimmed, without a trailing '.0', empty as null."""
    return f"NULLIF(regexp_replace({strip_ws(x)}, '\\.0$', ''), '')"


def nif_valid(c: str) -> str:
    """Check-digit validity of a canonical tax ID: 1, 0 or null."""
    digits = " + ".join(
        f"(ascii(substr({c}, {i + 1}, 1)) - 48) * {9 - i}" for i in range(9)
    )
    r = f"(({digits}) % 11)"
    return (
        f"(CASE WHEN {c} IS NULL THEN NULL "
        f"WHEN NOT regexp_full_match({c}, '[0-9]{{9}}') THEN 0 "
        f"WHEN {r} = 0 OR ({r} = 1 AND substr({c}, 9, 1) = '0') THEN 1 ELSE 0 END)"
    )


def nif_class(c: str, klass: str) -> str:
    first = f"substr({c}, 1, 1)"
    hit = {
        "singular": f"{first} IN ('1', '2')",
        "estrangeiro": f"{first} IN ('3', '4')",
        "coletivo": f"{first} = '5'",
        "outro": f"{first} NOT IN ('1', '2', '3', '4', '5')",
    }[klass]
    v = nif_valid(c)
    return f"(CASE WHEN {v} IS NULL THEN NULL WHEN {v} = 1 THEN CAST({hit} AS INTEGER) ELSE 0 END)"


_TIME = "(?:\\s+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}))?"
_YMD = "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + _TIME + "$"
_DMY = "^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})" + _TIME + "$"


def _g(t: str, pat: str, i: int) -> str:
    return f"COALESCE(CAST(NULLIF(regexp_extract({t}, '{pat}', {i}), '') AS BIGINT), 0)"


def parse_single_date(t: str) -> str:
    def ts(pat: str, y: int, m: int, d: int) -> str:
        return (
            f"(CASE WHEN {_g(t, pat, 6)} < 60 THEN try(make_timestamp({_g(t, pat, y)}, {_g(t, pat, m)}, "
            f"{_g(t, pat, d)}, {_g(t, pat, 4)}, {_g(t, pat, 5)}, CAST({_g(t, pat, 6)} AS DOUBLE))) END)"
        )
    return (
        f"(CASE WHEN regexp_matches({t}, '{_YMD}') THEN {ts(_YMD, 1, 2, 3)} "
        f"WHEN regexp_matches({t}, '{_DMY}') THEN {ts(_DMY, 3, 2, 1)} END)"
    )


def parse_date(x: str) -> str:
    """Mixed-format date text to timestamp: the latest of its 'e'-joined parts, null if any fails."""
    parts = f"list_transform(string_split({x}, 'e'), lambda p: {parse_single_date(strip_ws('p'))})"
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL "
        f"WHEN list_bool_or(list_transform({parts}, lambda q: q IS NULL)) THEN NULL "
        f"ELSE list_max({parts}) END)"
    )


def parse_amount(x: str) -> str:
    s = f"replace(regexp_replace({x}, '[\\s\\x{{00A0}}]', '', 'g'), ',', '.')"
    s = f"(CASE WHEN {s} = '224.08.' THEN '224.08' ELSE {s} END)"
    return (
        f"(CASE WHEN regexp_full_match({s}, '[+-]?(?:[0-9]+(?:\\.[0-9]{{0,2}})?|\\.[0-9]{{1,2}})') "
        f"THEN TRY_CAST({s} AS DECIMAL(18,2)) END)"
    )


def version_cols(n_doc: str = "n_doc") -> str:
    return (
        f"CAST(regexp_extract({n_doc}, '^([0-9]+)', 1) AS INTEGER) AS version, "
        f"COALESCE(CAST(NULLIF(regexp_extract({n_doc}, '^[0-9]+_([0-9]+)$', 1), '') AS INTEGER), 0) AS minor"
    )


def current_rows_cte(table: str, name: str) -> str:
    """CTE ``name``: rows of each project's current version (closing supersedes interim)."""
    return f"""
{name}_v AS (
  SELECT *, {version_cols()} FROM {table} WHERE regexp_full_match(n_doc, '[0-9]+(_[0-9]+)?')
),
{name}_stage AS (
  SELECT n_proj, CASE WHEN bool_or(fase = 'FACIE') THEN 'FACIE' ELSE 'APPI' END AS cur_fase
  FROM {table} GROUP BY n_proj
),
{name}_ranked AS (
  SELECT v.*, rank() OVER (PARTITION BY v.n_proj ORDER BY version DESC, minor DESC) AS _rk
  FROM {name}_v v JOIN {name}_stage s ON v.n_proj = s.n_proj AND v.fase = s.cur_fase
),
{name} AS (SELECT * EXCLUDE (_rk) FROM {name}_ranked WHERE _rk = 1)"""


# CTE ``cur``: the current valid lines with their canonical supplier ``supplier_nif``.
CURRENT_LINES_CTE = (
    "WITH " + current_rows_cte("invoice_lines", "cur_all") + f""",
cur AS (
  SELECT DISTINCT *, {canonical_nif('doc_nif')} AS supplier_nif FROM cur_all
  WHERE c_an IS DISTINCT FROM 'X' AND tipo IN ('FT', 'VE', 'CL')
)
"""
)
