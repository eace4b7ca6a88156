"""Sale-price parsing.

Survey prices are typed by hand: ``5,49``, ``R$ 5,49``, ``5.49 `` with a
trailing no-break space, ``n/d``, ``1.004,90``. Two parsers are offered:

* :func:`parse_price` (the default) removes every ``R$``, turns each decimal
  comma into a point and strips white space;
* :func:`parse_price_dot_only` removes every ``R`` and ``$`` character and
  accepts only dot-decimal numbers, so decimal commas are lost.

Both accept only a plain decimal number afterwards (no exponent, NaN,
infinity or thousands separator), require an absolute value below 10^8 and
round half up to four places, giving ``decimal(12,4)``. Everything happens
in JVM expressions, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fuelscope.functions.text import strip_unicode
from fuelscope.schema import PRICE_TYPE

# A plain decimal number: optional sign, digits with an optional point, or a
# point followed by digits.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def _checked_decimal(cleaned: Column) -> Column:
    return F.when(cleaned.rlike(DECIMAL_PATTERN), cleaned.try_cast(PRICE_TYPE))


def parse_price(raw: Column | str) -> Column:
    """Parse a price written with a decimal comma or point, ``R$`` optional."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    cleaned = strip_unicode(F.translate(F.replace(raw, F.lit("R$"), F.lit("")), ",", "."))
    return _checked_decimal(cleaned)


def parse_price_dot_only(raw: Column | str) -> Column:
    """Parse a price the dot-decimal way: drop ``R`` and ``$``, no commas."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    cleaned = strip_unicode(F.translate(raw, "R$", ""))
    return _checked_decimal(cleaned)
