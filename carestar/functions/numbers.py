"""Numbers landed as text, and decimal arithmetic that keeps every rounding step."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measures are whole numbers: decimals with scale 0, rounded half away from zero.
WHOLE = "decimal(38,0)"
# Quotients of whole numbers keep six decimals.
RATIO = "decimal(38,6)"

# A plain number: optional sign, digits with an optional point and fraction,
# optional exponent. Thousands separators, currency signs and words are not numbers.
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(text: Column | str, scale: int = 0) -> Column:
    """Text to a decimal with the given scale, rounding half away from zero.

    Surrounding blanks are ignored; anything that is not a plain number
    (``1,234``, ``$5``, ``n/a``, ``*``, empty) gives NULL, as does a value
    too large for 38 digits.
    """
    col = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(PLAIN_NUMBER),
                  trimmed.try_cast(f"decimal(38,{scale})"))


def safe_pct(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator * 100 / denominator``: the quotient of whole numbers is
    rounded half away from zero to six decimals, then to ``scale`` places.
    NULL when the denominator is 0 or NULL."""
    num = (numerator.cast(WHOLE) * F.lit(100)).cast(WHOLE)
    den = F.nullif(denominator.cast(WHOLE), F.lit(0).cast(WHOLE))
    ratio = F.round(num / den, 6).cast(RATIO)
    return F.round(ratio, scale).cast(f"decimal(9,{scale})")
