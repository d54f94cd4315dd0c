"""Column expressions for comma-separated on-time flight lines.

A line is split at every comma once its trailing commas are gone; quotes are
ordinary characters. Fields are addressed by position from 0. A delay field is
accepted when it is an optional sign followed by ASCII digits whose value fits
a signed 32-bit integer; a field starting with ``NA`` means "missing" and
counts as 0 where the rules allow it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lines whose text starts with this prefix are headers or stray totals lines.
HEADER_PREFIX = "Year"

# Prefix marking a missing value in a numeric field (so "NAN" is missing too).
MISSING_PREFIX = "NA"

# Strict integer syntax: optional sign and ASCII digits only, nothing else.
STRICT_INT_PATTERN = r"^[+-]?[0-9]+\z"

# Field positions (from 0) of the on-time record layout.
YEAR, MONTH, DAY = 0, 1, 2
FLIGHT_NUMBER, TAIL_NUMBER = 9, 10
ARR_DELAY, DEP_DELAY = 14, 15
ORIGIN, DEST, DISTANCE = 16, 17, 18

# Minimum field counts: a departure delay needs 16 fields, a flight number 10,
# and a full record 19.
DEPARTURE_FIELDS = DEP_DELAY + 1
FLIGHT_NUMBER_FIELDS = FLIGHT_NUMBER + 1
RECORD_FIELDS = DISTANCE + 1


def is_header(line: Column) -> Column:
    """True for lines starting with ``Year`` (case-sensitive)."""
    return line.startswith(HEADER_PREFIX)


def split_fields(line: Column) -> Column:
    """Fields of ``line``: trailing commas removed, then split at each comma."""
    return F.split(F.rtrim(line, F.lit(",")), ",")


def field(fields: Column, position: int) -> Column:
    """Field at ``position`` (from 0), NULL when the line is shorter."""
    return F.get(fields, position)


def strict_int(text: Column) -> Column:
    """``text`` as an int when it is an optional sign and ASCII digits within
    32 bits, else NULL. Blanks, decimals and non-ASCII digits are rejected."""
    return F.when(text.rlike(STRICT_INT_PATTERN), text.try_cast("int"))


def is_missing(text: Column) -> Column:
    """True when ``text`` starts with ``NA`` (NULL when ``text`` is NULL)."""
    return text.startswith(MISSING_PREFIX)


def delay_or_missing(text: Column) -> Column:
    """Delay value of a field that may be ``NA``: 0 for missing, the strict
    integer otherwise, NULL when the field is neither (a bad delay)."""
    return F.when(is_missing(text), F.lit(0)).otherwise(strict_int(text))
