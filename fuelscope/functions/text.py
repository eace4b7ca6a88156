"""String clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, by code point ranges: the White_Space property
# (tab..carriage return, space, U+0085, no-break space, U+1680,
# U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000) plus the ASCII
# separators U+001C..U+001F, which Python's str.strip() also removes.
WHITE_SPACE_RANGES = [(0x09, 0x0D), (0x1C, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680),
                      (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F),
                      (0x3000, 0x3000)]
WHITE_SPACE = "".join(chr(c) for lo, hi in WHITE_SPACE_RANGES for c in range(lo, hi + 1))


def strip_unicode(col: Column) -> Column:
    """Remove Unicode white space (no-break space included) at both ends.

    ``btrim`` with an explicit character set: a plain scan from both ends,
    several times cheaper than a regular expression.
    """
    return F.btrim(col, F.lit(WHITE_SPACE))


def empty_to_null(col: Column) -> Column:
    """Turn the empty string into NULL."""
    return F.nullif(col, F.lit(""))
