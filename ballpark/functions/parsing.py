"""Parsing feed text into typed values, as column expressions.

Every parser returns NULL for text that does not parse, so that callers can
tell "absent" (input NULL) from "bad" (input present, parse NULL).  All of them
stay inside Spark's generated code: regular expressions and casts, no UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional surrounding spaces, optional sign, decimal digits.
INT_PATTERN = r"^ *[+-]?[0-9]+ *\z"
# 'YYYY-MM-DD HH:MM:SS', 'T' allowed for the space, optional trailing 'Z'.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# 8-4-4-4-12 hexadecimal digits, either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
LOWER_UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: str | Column, wide: bool = False) -> Column:
    """Integer text to INT (or BIGINT when ``wide``); NULL if absent, malformed or out of range."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), F.trim(c).try_cast("bigint" if wide else "int"))


def parse_timestamp(c: str | Column) -> Column:
    """Feed timestamp text to TIMESTAMP_NTZ, ignoring a 'T' separator and a trailing 'Z'."""
    c = _col(c)
    text = F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8))
    return F.when(c.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(c: str | Column) -> Column:
    """'YYYY-MM-DD' text to DATE."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def is_uuid(c: str | Column) -> Column:
    return _col(c).rlike(UUID_PATTERN)


def empty_to_null(c: str | Column) -> Column:
    """'' becomes NULL; everything else is kept."""
    c = _col(c)
    return F.when(c != "", c)


def null_to_empty(c: str | Column) -> Column:
    """NULL becomes ''; a CSV reader sees both as an empty field."""
    return F.coalesce(_col(c), F.lit(""))


def parse_flag(c: str | Column) -> Column:
    """True only for the exact text 'True'."""
    return _col(c).eqNullSafe("True")


def fails(raw: str | Column, parsed: Column) -> Column:
    """Present text that did not parse."""
    return _col(raw).isNotNull() & parsed.isNull()


# The same parsing rules as SQL text, for the SQL statements of the feed queries.

def sql_int(c: str, wide: bool = False) -> str:
    t = "BIGINT" if wide else "INTEGER"
    return f"(CASE WHEN regexp_full_match({c}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({c}) AS {t}) END)"


def sql_timestamp(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z?')"
        f" THEN TRY_CAST(substr({c}, 1, 10) || ' ' || substr({c}, 12, 8) AS TIMESTAMP) END)"
    )


def sql_date(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END)"


def sql_fails(c: str, parsed: str) -> str:
    return f"({c} IS NOT NULL AND {parsed} IS NULL)"
