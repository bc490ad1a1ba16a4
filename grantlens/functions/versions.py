"""Review-version texts: ``major`` or ``major_minor`` (``9_2`` precedes ``10``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VERSION_PATTERN = r"^([0-9]+)(?:_([0-9]+))?$"
INTEGER_PATTERN = r"^[0-9]+$"


def version_major(n_doc: Column | str) -> Column:
    """Major part as int, null when the text is not ``major`` or ``major_minor``."""
    c = F.col(n_doc) if isinstance(n_doc, str) else n_doc
    return F.when(c.rlike(VERSION_PATTERN), F.regexp_extract(c, VERSION_PATTERN, 1).try_cast("int"))


def version_minor(n_doc: Column | str) -> Column:
    """Minor part as int (0 when absent), null when the text has another form."""
    c = F.col(n_doc) if isinstance(n_doc, str) else n_doc
    m = F.regexp_extract(c, VERSION_PATTERN, 2)
    return F.when(
        c.rlike(VERSION_PATTERN), F.when(m == "", F.lit(0)).otherwise(m.try_cast("int"))
    )


def plain_integer(n_doc: Column | str) -> Column:
    """Trimmed text that is a plain non-negative integer, as int; otherwise null."""
    c = F.col(n_doc) if isinstance(n_doc, str) else n_doc
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))
