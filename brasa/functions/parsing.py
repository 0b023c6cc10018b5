"""Typing of the raw text of an export line.

Exports carry every value as text, with junk such as ``NaN``, ``n/d``, comma decimals
or empty fields. These expressions turn text into typed values and junk into NULL
without ever failing a task, so that ANSI mode stays on for the rest of the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign, fraction and exponent, surrounded by
# optional white space: 12, -5.12345, .5, 1e-3. NaN, Infinity, hex and suffixed
# literals, which a bare cast would accept, do not match.
DECIMAL_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"
# The characters such a number may contain: digits, sign, point, exponent, white space.
NUMBER_CHARS = "0123456789+-.eE \t\n\r\f\x0b"

# Accepted detection time layouts (whole text): yyyy/MM/dd HH:mm:ss,
# yyyy-MM-dd HH:mm:ss and yyyy-MM-ddTHH:mm:ss.
TIME_PATTERN = (
    r"^(?:\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}"
    r"|\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2})\z"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Empty text becomes NULL; any other text is kept exactly."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def decimal_or_null(c: str | Column) -> Column:
    """Double value of a decimal number written as text, else NULL."""
    # Equivalent to DECIMAL_PATTERN without a regex: only digits, sign, point,
    # exponent and white space may appear, so the letters a bare cast would accept
    # (NaN, Infinity, 1d, hex) are out, and the cast rejects any other misplacement.
    c = _col(c)
    only_number_chars = F.translate(c, NUMBER_CHARS, "") == F.lit("")
    # Nearly every text begins and ends like a number. Of those a cast accepts nothing else but
    # hex, so their characters need not be looked up one by one.
    plain = ((c >= F.lit("+")) & (c < F.lit(":")) & F.substring(c, -1, 1).between(F.lit("."), F.lit("9"))
             & ~F.contains(c, F.lit("x")) & ~F.contains(c, F.lit("X")))
    return F.when(plain | only_number_chars, c.try_cast("double"))


def whole_number_or_null(c: str | Column) -> Column:
    """Integer value of text such as ``12`` or ``12.0``; NULL for fractions and junk."""
    x = decimal_or_null(c)
    return F.when(
        (x == F.floor(x)) & (F.abs(x) <= F.lit(2147483647.0)), x.try_cast("int")
    )


def detection_time(c: str | Column) -> Column:
    """Timestamp without zone of a detection time, or NULL.

    The whole text must match one of the accepted layouts and name a real
    calendar time (2024-02-29 is real, 2025-02-29 is not). The time is taken as
    written: the session time zone plays no part.
    """
    c = _col(c)
    return F.when(c.rlike(TIME_PATTERN), F.replace(c, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz"))
