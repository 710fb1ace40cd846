"""Column expressions for cleaning hand-typed text fields.

All of these are built-in Spark expressions: they compile into whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of "no value" found in hand-typed list and trip columns.
MISSING_SPELLINGS = ("", "null")

# Exact layout a pickup time must have to be read as a timestamp.
PICKUP_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
PICKUP_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: str | Column) -> Column:
    """NULL when the text is NULL, '' or 'null' (exact, case-sensitive); else unchanged."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_SPELLINGS), c)


def is_present(c: str | Column) -> Column:
    """True when a list or trip field holds a value (not NULL, '' or 'null')."""
    c = _col(c)
    return F.coalesce(~c.isin(*MISSING_SPELLINGS), F.lit(False))


def id_tokens(c: str | Column) -> Column:
    """Comma-separated id list as an array of trimmed, non-empty text tokens.

    A missing list (NULL, '' or 'null') gives an empty array, never NULL, so
    array arithmetic on it needs no special case.
    """
    c = missing_to_null(c)
    tokens = F.transform(F.split(c, ","), lambda t: F.trim(t))
    return F.coalesce(F.filter(tokens, lambda t: t != ""), F.array().cast("array<string>"))


def id_list(c: str | Column) -> Column:
    """Comma-separated id list as ``array<int>`` in list order.

    Tokens that are not integers become NULL elements: they can never match a
    lookup id, but they still occupy their place in the list.
    """
    return F.transform(id_tokens(c), lambda t: t.try_cast("int"))


def strip_unit(c: str | Column) -> Column:
    """Trip text without its unit: lower-case ASCII letters deleted, blanks trimmed."""
    return F.trim(F.regexp_replace(missing_to_null(c), "[a-z]", ""))


def parse_distance_km(c: str | Column) -> Column:
    """Distance text ('12.3km', '12.3 km', '12') as DECIMAL(12,2) km; unreadable is NULL."""
    return strip_unit(c).try_cast("decimal(12,2)")


def parse_duration_minutes(c: str | Column) -> Column:
    """Duration text ('25 minutes', '25mins', '25') as INT minutes; non-integers are NULL."""
    s = strip_unit(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))


def parse_pickup_time(c: str | Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text as TIMESTAMP_NTZ; anything else (or an impossible date) is NULL."""
    c = missing_to_null(c)
    return F.when(
        c.rlike(PICKUP_TIME_PATTERN),
        c.try_cast("timestamp_ntz"),
    )


def is_successful(cancellation: str | Column) -> Column:
    """A dispatch succeeded unless its cancellation text contains 'Cancel' (case-sensitive)."""
    c = _col(cancellation)
    return c.isNull() | ~c.contains("Cancel")
