"""Parsing of dates typed by hand in several formats.

Accepted, after trimming: ``yyyy-m-d`` or ``d-m-yyyy`` (one- or two-digit day and month,
four-digit year), optionally followed by white space and ``h:m:s``. The value must be a
real calendar date and time. A text holding several dates joined by ``e`` ("and") gives
the latest of them, but only when every part parses. Everything else is null, so that a
check can list the text instead of the job failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME = r"(?:\s+([0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}))?"
# A date in either order of its parts, or else any text, of which no group is kept.
DATE_PATTERN = (r"^\s*(?:([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})|([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}))" + _TIME
                + r"\s*$|^(?s:.+)$")
YEAR_FIRST = "$1$6-$2$5-$3$4 $7"

# Whole-value fixes of known typos in two iapmei date columns, as (column, bad, good).
IAPMEI_DATE_FIXES = (
    ("poc_data", "10-04-215", "10-04-2015"),
    ("quit_data", "04-04-207", "04-04-2007"),
    ("quit_data", "201901-28", "2019-01-28"),
)
# iapmei columns whose '/' separators are rewritten as '-'.
IAPMEI_SLASH_COLUMNS = ("poc_data", "quit_data")


def parse_single_date(text: Column) -> Column:
    """One date text to ``timestamp_ntz``, or null.

    A single replacement puts the year first and empties all other texts, so the cast only
    has to rule out days and times that don't exist.
    """
    return F.regexp_replace(text, DATE_PATTERN, YEAR_FIRST).try_cast("timestamp_ntz")


def parse_mixed_date(text: Column | str) -> Column:
    """Parse a date text that may hold several dates joined by ``e``; keep the latest.

    Null when the text is null or when any of its parts fails to parse. Only texts with an
    ``e`` are split, as going through an array costs far more than the date itself.
    """
    c = F.col(text) if isinstance(text, str) else text
    parts = F.transform(F.split(c, "e"), lambda p: parse_single_date(p))
    latest = F.when(~F.exists(parts, lambda p: p.isNull()), F.array_max(parts))
    return F.when(F.contains(c, F.lit("e")), latest).otherwise(parse_single_date(c))


def fix_iapmei_date_text(column: str, text: Column, agency: Column) -> Column:
    """Apply the iapmei whole-value typo fixes and slash rewrite to one date column."""
    fixes = [(bad, good) for (c, bad, good) in IAPMEI_DATE_FIXES if c == column]
    if not fixes and column not in IAPMEI_SLASH_COLUMNS:
        return text
    fixed = text
    for bad, good in fixes:
        fixed = F.when(fixed == bad, F.lit(good)).otherwise(fixed)
    if column in IAPMEI_SLASH_COLUMNS:
        fixed = F.translate(fixed, "/", "-")
    return F.when(agency.eqNullSafe("iapmei"), fixed).otherwise(text)
