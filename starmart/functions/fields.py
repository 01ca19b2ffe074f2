"""Strict parsing of delimited text fields into typed values.

Delivered lines are split on ``|`` outside double quotes; quotes are then
removed, and an empty field is NULL. Typed fields accept only their plain
form, anything else becomes NULL:

* integers: an optional minus sign and digits, within the int range;
* amounts: an optional minus sign, digits, and an optional decimal point
  followed by digits (a decimal comma is not a number);
* times: exactly ``yyyy-MM-dd HH:mm:ss`` naming a real calendar instant.

Everything is a built-in expression, so parsing stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its |, read from the left: a quote opens a span that runs to the next quote or the end.
FIELD_AFTER_BAR = r'\|((?:[^|"]++|"[^"]*+(?:"|\z))*+)'

INT_PATTERN = r"^-?[0-9]+\z"
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def strip_line_break(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.when(F.endswith(line, F.lit("\r")), F.regexp_replace(line, r"\r\z", "")).otherwise(line)


def split_fields(line: Column) -> Column:
    """Raw fields of a line (quotes still present), trailing empty fields kept.

    Lines without a quote take the plain split; only quoted lines pay for
    the quote-aware pattern.
    """
    quoted = F.instr(line, '"') > 0
    return F.when(quoted, F.regexp_extract_all(F.concat(F.lit("|"), line), F.lit(FIELD_AFTER_BAR), F.lit(1))).otherwise(F.split(line, r"\|", -1))


def field(fields: Column, position: int) -> Column:
    """Field at 1-based ``position`` with quotes removed; NULL if empty or absent."""
    raw = F.try_element_at(fields, F.lit(position))
    return F.nullif(F.replace(raw, F.lit('"'), F.lit("")), F.lit(""))


def parse_int(text: Column) -> Column:
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_amount(text: Column) -> Column:
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("double"))


def parse_time(text: Column) -> Column:
    """Wall-clock timestamp of ``yyyy-MM-dd HH:mm:ss``; NULL when not a real instant.

    The pattern fixes the layout; the cast then rejects impossible dates
    and hours, without any time zone.
    """
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def is_bad(text: Column, parsed: Column) -> Column:
    """A non-empty field that did not parse."""
    return text.isNotNull() & parsed.isNull()
