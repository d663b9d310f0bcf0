"""Text-to-number parsing for record-file fields, as native column expressions.

Each parser reads its input once (one regular-expression extraction), which keeps the
expressions small when the optimizer substitutes them into pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as a float reader accepts it, surrounded by optional whitespace:
# optional sign, digits with an optional fraction or a bare fraction, an optional
# exponent, or inf / infinity / nan in any case. Anything else ('1d', hex, commas,
# words) does not parse. Group 1 is the number without the whitespace.
NUMBER_PATTERN = r"(?i)^\s*([+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf(?:inity)?|nan))\s*$"

# Elapsed time since admission as two integer fields, hours and minutes, surrounded by
# optional whitespace. Hours may exceed 23.
ELAPSED_PATTERN = r"^\s*[0-9]+:[0-9]+\s*\z"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing whitespace of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


WHITESPACE = " \t\n\r\x0b\x0c"


# Words a float reader accepts besides decimal numbers (compared in lower case).
SPECIAL_NUMBERS = ("inf", "+inf", "-inf", "infinity", "+infinity", "-infinity", "nan", "+nan", "-nan")


def parse_number(c: Column) -> Column:
    """Text as a double; NULL when it is not a decimal number or when it is NaN.

    Accepted: optional surrounding whitespace, a sign, digits with an optional fraction
    or a bare fraction, an optional exponent, or inf / infinity / nan in any case.
    Rejected: suffixes such as '1d', hexadecimal, commas, words. Characters are checked
    with ``translate`` (no regular expression), then the text is cast.
    """
    text = F.trim(c, F.lit(WHITESPACE))
    lowered = F.lower(text)
    plain = (F.length(text) > 0) & (F.translate(lowered, "0123456789+-.e", "") == "")
    accepted = plain | lowered.isin(list(SPECIAL_NUMBERS))
    number = F.when(accepted, text.try_cast("double"))
    return F.nanvl(number, F.lit(None).cast("double"))


def elapsed_minutes(c: Column) -> Column:
    """``h:m`` text as ``60*h + m`` minutes; NULL when it is not two integer fields or too large.

    Whitespace around the text is ignored; the fields must be plain digits. One match per text is
    cheaper than splitting it and checking each field with ``translate``.
    """
    hours, minutes = (F.substring_index(c, ":", k).try_cast("bigint") for k in (1, -1))
    return F.when(c.rlike(ELAPSED_PATTERN), F.try_add(F.try_multiply(hours, F.lit(60)), minutes))
