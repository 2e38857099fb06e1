"""Strict text-to-number parsing for the untyped activity export.

Each value is trimmed of surrounding white space, and empty text counts as missing. A value is
*bad* when text is present but does not parse; that flag sends a row to quarantine, while the
parsed value is NULL for both missing and bad text. Parsing is regex-gated before the cast,
because Spark's own casts accept forms the export never means ("1d" as a double).

The expressions are kept flat (no nested ``nullif``/``when`` around the trimmed text), because
the optimizer inlines them into filters as well as projections.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a plain decimal number may use once commas became dots; anything else (letters
# such as the "d" suffix or "NaN" that Spark's cast would accept) makes the text bad.
NUMBER_CHARS = "0123456789.eE+-"
WHITE_SPACE = " \t\n\r\f\u000b"


def trimmed(col: Column) -> Column:
    """Text without surrounding white space (empty when blank, NULL when NULL)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def comma_to_dot(col: Column) -> Column:
    """Replace every decimal comma by a dot; NULL stays NULL, nothing else changes."""
    return F.replace(col, F.lit(","), F.lit("."))


def int_from_text(txt: Column) -> Column:
    """Integer value of trimmed text; NULL unless it is a 32-bit base-10 integer.

    The ANSI string-to-int cast accepts exactly an optional sign and ASCII digits, and rejects
    fractions ("4.0") and overflow, so it needs no extra guard.
    """
    return txt.try_cast("int")


def double_from_text(txt: Column) -> Column:
    """Double value of trimmed text with dots; NULL unless it is a plain number."""
    plain = F.translate(txt, NUMBER_CHARS, "") == ""
    return F.when(plain, txt.try_cast("double"))


def is_bad(txt: Column, value: Column) -> Column:
    """True when trimmed text is present but its value did not parse (never NULL)."""
    return (F.length(txt) > 0) & value.isNull() & txt.isNotNull()


def parse_int(col: Column) -> tuple[Column, Column]:
    """(value, bad) for text meant as an integer (" 5" is 5, "044" is 44, "4.0" is bad)."""
    txt = trimmed(col)
    value = int_from_text(txt)
    return value, is_bad(txt, value)


def parse_decimal_comma(col: Column) -> tuple[Column, Column]:
    """(value, bad) for text with a decimal comma ("2,5" is 2.5, "1,2,3" and "-" are bad)."""
    txt = comma_to_dot(trimmed(col))
    value = double_from_text(txt)
    return value, is_bad(txt, value)
