"""Expressions for parsing CSV fields. ``text`` is a column name or a SQL expression."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from lotclock.functions.literals import text_literal

# Padding is any character from U+0000 to U+0020 (space). Other Unicode whitespace is preserved.
_PADDING_CHARS = text_literal("".join(map(chr, range(0x21))))
_PLAIN_DIGITS_PATTERN = text_literal(r"\A[0-9]{1,15}\z")
_PADDED_NUMBER_PATTERN = text_literal(
    r"\A[\x00-\x20]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[\x00-\x20]*+\z"
)


def strip_padding(text: str) -> Column:
    """Trim leading and trailing spaces, tabs and control characters."""
    # Trimming by a character set is slow and rarely needed, so check the first and last bytes.
    is_trimmed = f"{text} >= '!' AND substring(binary({text}), -1, 1) >= binary('!')"
    return expr(f"if({is_trimmed}, {text}, btrim({text}, {_PADDING_CHARS}))")


def to_number(text: str) -> Column:
    """Parse a finite decimal number as a double, ignoring padding; return null if invalid.

    A plain cast would also accept ``NaN``, ``Infinity``, ``12d`` and hexadecimal.
    """
    number = f"try_cast({text} AS double)"
    is_valid = (
        f"{text} RLIKE {_PADDED_NUMBER_PATTERN} AND abs({number}) < double('inf')"
    )
    return expr(
        f"if({text} RLIKE {_PLAIN_DIGITS_PATTERN} OR ({is_valid}), {number}, NULL)"
    )
