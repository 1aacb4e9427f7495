"""Validation rules for reading lines, tokens and readings-table rows.

A reading line is ``<time token>\\t<reading>[\\t<reading>...]``.  The rules are expressed as
native Spark column expressions (Java regular expressions evaluated inside whole-stage codegen),
so that they run unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A reading: optional sign, digits with an optional fraction or a bare fraction, optional exponent.
# Anchored with \z so that a trailing line terminator does not match.
READING_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A time token: ASCII digits with at most one '.', at least one digit.
TOKEN_PATTERN = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A time slot: exactly one ASCII digit.
SLOT_PATTERN = r"^[0-9]\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_reading(col: Column | str) -> Column:
    """True when the text is a well-formed reading (no trimming, NaN/Infinity/commas rejected)."""
    c = _c(col)
    return F.coalesce(c.rlike(READING_PATTERN), F.lit(False))


def is_token(col: Column | str) -> Column:
    """True when the text is digits with at most one '.'."""
    c = _c(col)
    return F.coalesce(c.rlike(TOKEN_PATTERN), F.lit(False))


def is_slot(col: Column | str) -> Column:
    """True when the text is exactly one ASCII digit."""
    c = _c(col)
    return F.coalesce(c.rlike(SLOT_PATTERN), F.lit(False))


def is_line_token(col: Column | str) -> Column:
    """Token rule for raw lines: a token of at least 4 characters whose 4th character is a digit."""
    c = _c(col)
    return is_token(c) & (F.length(c) >= 4) & F.substring(c, 4, 1).rlike("^[0-9]\\z")


def split_fields(col: Column | str) -> Column:
    """Split a reading line on tab, keeping empty fields."""
    return F.split(_c(col), "\t", -1)


def line_parts(col: Column | str) -> dict[str, Column]:
    """Token, reading and slot text of a reading line (null where a field is missing).

    The split stops after the second tab, so long trailing fields are not cut up.
    """
    fields = F.split(_c(col), "\t", 3)
    token = F.get(fields, 0)
    reading = F.get(fields, 1)
    return {"token": token, "reading": reading, "slot": F.substring(token, 4, 1)}


def line_problem(col: Column | str) -> Column:
    """First reason a message value is not a well-formed reading line, or null when it is.

    Reasons, in order: ``null``, ``no_reading`` (no field 1 or it is empty), ``bad_token``,
    ``bad_reading``.
    """
    c = _c(col)
    p = line_parts(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(p["reading"].isNull() | (p["reading"] == ""), F.lit("no_reading"))
        .when(~is_line_token(p["token"]), F.lit("bad_token"))
        .when(~is_reading(p["reading"]), F.lit("bad_reading"))
    )


# A whole well-formed line in one pattern: a token of at least 4 characters whose 4th is a digit
# (the lookahead), a tab, a reading, then optionally more tab-separated fields.  One regex pass per
# line instead of splitting it several times.
LINE_PATTERN = (
    r"^(?=[^\t]{3}[0-9])([0-9]+(\.[0-9]*)?|\.[0-9]+)"
    r"\t[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?(\t[\s\S]*)?\z"
)


def is_well_formed_line(col: Column | str) -> Column:
    """True when the line has a valid token and a valid first reading."""
    return F.coalesce(_c(col).rlike(LINE_PATTERN), F.lit(False))


def readings_row_problem(id_col: str = "id", date_col: str = "date", value_col: str = "value") -> Column:
    """First reason a readings-table row does not convert, or null when it does.

    Reasons, in order: ``bad_slot``, ``bad_token``, ``null_value``, ``bad_value``.
    """
    return (
        F.when(~is_slot(id_col), F.lit("bad_slot"))
        .when(~is_token(date_col), F.lit("bad_token"))
        .when(F.col(value_col).isNull(), F.lit("null_value"))
        .when(~is_reading(value_col), F.lit("bad_value"))
    )


def is_well_formed_reading_row(id_col: str = "id", date_col: str = "date", value_col: str = "value") -> Column:
    """True when a readings-table row converts to (float slot, double token, double reading)."""
    return is_slot(id_col) & is_token(date_col) & is_reading(value_col)
