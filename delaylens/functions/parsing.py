"""Lenient parsing of raw text exports into typed columns.

Every function maps a string column to a typed column and never raises:
values that cannot be read become NULL, so a single bad cell never aborts a
job. All work is done with built-in expressions, which keeps cleaning inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text tokens that an export writes for a missing value (compared exactly, after stripping).
NULL_TOKENS = ("", "nan", "None")

# Spellings of booleans, compared after stripping and lower-casing.
TRUE_TOKENS = ("true", "1", "yes", "y")
FALSE_TOKENS = ("false", "0", "no", "n")

# Leading/trailing white space, including tabs and Unicode spaces (Unicode White_Space), as a trim set.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# A decimal numeral: optional sign, digits with an optional fraction.
_DECIMAL_NUMERAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# A whole numeral: digits optionally followed by a zero fraction ("82", "82.0", "82.").
_WHOLE_NUMERAL = r"^[+-]?\d+(\.0*)?$"
# An ISO date, optionally followed by a space or 'T' and a time of day.
_ISO_DATE = r"^(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?([zZ]|[+-]\d{2}:?\d{2})?)?$"


def strip_text(col: Column) -> Column:
    """Strip white space at both ends."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def missing_as_null(stripped: Column) -> Column:
    """Turn the export's missing-value tokens into NULL."""
    return F.when(~stripped.isin(*NULL_TOKENS), stripped)


def clean_text(col: Column | str) -> Column:
    """Strip white space at both ends and turn the export's missing-value tokens into NULL."""
    return missing_as_null(strip_text(F.col(col) if isinstance(col, str) else col))


def parse_int(text: Column) -> Column:
    """Whole decimal numerals ('82', '82.0') become an int; fractions and other text become NULL."""
    # The pattern guarantees the text before any '.' is the whole number.
    whole = F.substring_index(text, ".", 1)
    return F.when(text.rlike(_WHOLE_NUMERAL), whole.try_cast("int"))


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """The exact decimal value of a numeral; anything that is not a number becomes NULL."""
    return F.when(text.rlike(_DECIMAL_NUMERAL), text.try_cast(f"decimal({precision},{scale})"))


def parse_date(text: Column) -> Column:
    """ISO dates, dropping a time of day; impossible dates and other text become NULL."""
    # The pattern guarantees the first ten characters are the yyyy-MM-dd part.
    return F.when(text.rlike(_ISO_DATE), F.substring(text, 1, 10).try_cast("date"))


def parse_bool(text: Column) -> Column:
    """true/1/yes/y and false/0/no/n in any case; anything else is NULL."""
    low = F.lower(text)
    return F.when(low.isin(*TRUE_TOKENS), F.lit(True)).when(low.isin(*FALSE_TOKENS), F.lit(False))


def truthy_flag(col: Column | str) -> Column:
    """1 when the value, as stripped lower-case text, is a true spelling; 0 otherwise, NULL included."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.lower(F.btrim(c.cast("string"), F.lit(WHITE_SPACE)))
    return F.when(text.isin(*TRUE_TOKENS), F.lit(1)).otherwise(F.lit(0))
