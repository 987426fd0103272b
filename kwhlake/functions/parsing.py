"""Strict readers for raw text fields and the load date of a landed file.

All of them are built-in Catalyst expressions (regex checks and ``try_cast``),
so they run inside whole-stage code generation and a value that does not read
becomes NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import DATE, DECIMAL, TEXT, TIMESTAMP

# Plain decimal text: optional minus, digits, optional dot and digits.
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# A trade time written 'yyyy-MM-dd HH:mm:ss', no zone.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A calendar date written 'yyyy-MM-dd'.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A final path segment written by a Spark-style writer ('part-...').
PART_FILE_PATTERN = r"(^|/)part-[^/]*$"
# The last run of exactly eight digits with no digit right before or after it;
# the greedy prefix makes the match the last such run in the path.
LOAD_DATE_RUN_PATTERN = r"^(?:.*[^0-9])?([0-9]{8})(?:[^0-9].*)?$"


def plain_decimal(col: Column | str) -> Column:
    """DOUBLE from plain decimal text, NULL when the text is anything else."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN), c.try_cast("double"))


def strict_timestamp(col: Column | str) -> Column:
    """TIMESTAMP_NTZ from 'yyyy-MM-dd HH:mm:ss' text naming a real time."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def strict_date(col: Column | str) -> Column:
    """DATE from 'yyyy-MM-dd' text naming a real calendar day."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def typed(col: str, kind: str) -> Column:
    """The typed value of a raw text column of the given kind."""
    if kind == TEXT:
        return F.col(col)
    if kind == DECIMAL:
        return plain_decimal(col)
    if kind == TIMESTAMP:
        return strict_timestamp(col)
    if kind == DATE:
        return strict_date(col)
    raise ValueError(f"unknown column kind {kind!r}")


def readable(col: str, kind: str) -> Column:
    """Whether a raw text column has a typed value; for a decimal its pattern alone tells."""
    return F.col(col).rlike(PLAIN_DECIMAL_PATTERN) if kind == DECIMAL else typed(col, kind).isNotNull()


def typed_readable(col: str, kind: str) -> Column:
    """The typed value of a raw text column that is known to be ``readable``, without checking it again."""
    casts = {DECIMAL: "double", TIMESTAMP: "timestamp_ntz", DATE: "date"}
    return F.col(col).try_cast(casts[kind]) if kind in casts else typed(col, kind)


def path_load_date(path: Column | str) -> Column:
    """Load date stamped in a landed file's path, NULL when undated.

    A last segment named ``part-...`` is a writer's file name and is ignored
    (its writer id may hold eight digits).  In the rest, the last standalone
    run of exactly eight digits must read as a real ``yyyyMMdd`` date.  Shorter
    runs such as ``run-123456`` or ``year=2023`` never count.
    """
    p = F.col(path) if isinstance(path, str) else path
    trimmed = F.regexp_replace(p, PART_FILE_PATTERN, "")
    digits = F.regexp_extract(trimmed, LOAD_DATE_RUN_PATTERN, 1)
    text = F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 2),
                       F.substring(digits, 7, 2))
    return F.when(F.length(digits) == 8, text.try_cast("date"))


def date_parts(date_col: Column | str, prefix: str = "") -> dict[str, Column]:
    """Integer year, month and day columns of a DATE or timestamp column."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return {
        f"{prefix}year": F.year(d).cast("int"),
        f"{prefix}month": F.month(d).cast("int"),
        f"{prefix}day": F.dayofmonth(d).cast("int"),
    }
