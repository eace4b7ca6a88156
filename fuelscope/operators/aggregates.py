"""Price aggregates shared by the questions.

Prices are ``decimal(12,4)``, so sums are exact and do not depend on row
order or partitioning; a mean is the sum in whole units of the last decimal
divided by the count in the same units. Both are exact, so the division rounds
once and equal means are equal doubles: rankings see their ties. Exact medians and quantiles are read off price
value counts (:func:`price_distribution`): counting per (group, price)
first spreads even a group holding a third of all rows over many tasks,
and the per-group step then sees one row per distinct price.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def n_rows() -> Column:
    return F.count(F.lit(1))


def with_totals(groups: DataFrame, keys: Sequence[str], **totals: Column) -> DataFrame:
    """``groups`` with ``totals`` (aggregates over equal ``keys``, NULL equal to NULL) as further columns.

    The totals are one row per key and are joined back, so a key with many groups
    stays spread over its tasks, which a window would bring into one.
    """
    per_key = groups.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys]).agg(
        *[total.alias(name) for name, total in totals.items()])
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return groups.join(per_key, same).drop(*[f"_of_{k}" for k in keys])


def mean_price(col: Column | str = "price") -> Column:
    """Unrounded mean as ``sum / n`` (NULL for an empty group)."""
    return mean_from(F.sum(col), F.count(col))


def mean_from(sum_col: Column | str, n_col: Column | str) -> Column:
    """Mean from a decimal sum (four decimals) and a count computed earlier."""
    sum_col = F.col(sum_col) if isinstance(sum_col, str) else sum_col
    n_col = F.col(n_col) if isinstance(n_col, str) else n_col
    units = (sum_col * F.lit(10000)).cast("decimal(38,0)")
    return units.cast("double") / (n_col * F.lit(10000))


def rounded_mean_from(sum_col: Column | str, n_col: Column | str, places: int = 2) -> Column:
    """Mean rounded half away from zero to ``places`` decimals, exactly.

    The sum has four decimals, so ``units = sum * 10^4`` is an integer and the
    rounded mean is ``sign * floor((2|units| + 10^(4-places) n) / (2 * 10^(4-places) n))``
    in units of ``10^-places``; the arithmetic is integral, so no intermediate
    rounding can move a value across a half.
    """
    sum_col = F.col(sum_col) if isinstance(sum_col, str) else sum_col
    n_col = F.col(n_col) if isinstance(n_col, str) else n_col
    step = 10 ** (4 - places)
    units = (sum_col * F.lit(10000)).cast("decimal(38,0)")
    n_dec = n_col.cast("decimal(38,0)")
    magnitude = (F.abs(units) * 2 + n_dec * step).cast("decimal(38,0)")
    denominator = (n_dec * (2 * step)).cast("decimal(38,0)")
    # Integral quotient: subtracting the remainder leaves an exact multiple.
    steps = ((magnitude - magnitude % denominator) / denominator).cast("decimal(38,0)")
    signed = F.when(units < 0, -steps).otherwise(steps)
    return signed.cast("double") / F.lit(float(10 ** places))


def median_price(col: str = "price") -> Column:
    """Exact median: the middle price, or the mean of the two middle ones."""
    return F.median(col)


def stddev_from_sums(n: Column, s1: Column, s2: Column, sample: bool = False) -> Column:
    """Standard deviation from a count and exact decimal sums of ``x`` and ``x^2``.

    With the sums in whole units of the price's last digit (10^-4) and ``q``
    the mean rounded down to a unit, ``sum((x - q)^2)`` is an exact integer
    made from the sums, and what the rounding left out is under one unit. So
    nothing large is subtracted in floating point, whatever the group's size,
    equal values give exactly 0, and the result does not depend on how rows
    were partitioned. NULL for no rows, and for the sample deviation of one row.
    """
    units1 = (s1 * F.lit(10 ** 4)).cast("decimal(38,0)")
    units2 = (s2 * F.lit(10 ** 8)).cast("decimal(38,0)")
    n_dec = F.greatest(n, F.lit(1)).cast("decimal(18,0)")
    rest = F.pmod(units1, n_dec)
    q = ((units1 - rest) / n_dec).cast("decimal(18,0)")
    around = units2 - (q * (units1 + rest)).cast("decimal(38,0)")
    share = rest.cast("double") / n_dec.cast("double")
    squares = around.cast("double") - n.cast("double") * share * share
    variance = F.greatest(squares / ((n - 1) if sample else n) / 1e8, F.lit(0.0))
    undefined = (n == 0) | ((n == 1) if sample else F.lit(False))
    return F.when(~undefined, F.sqrt(variance))


def stddev_price(col: str = "price", sample: bool = False) -> Column:
    """Population (default) or sample standard deviation, independent of row order.

    See :func:`stddev_from_sums`; the sums are ordinary aggregates, combined
    before the shuffle.
    """
    x = F.col(col)
    return stddev_from_sums(F.count(x), F.sum(x), F.sum(x * x), sample)


def squares_times(price: Column, count: Column) -> Column:
    """``price^2 * count`` exactly, as ``decimal(38,8)``.

    A price below 10^8 with four decimals squares into ``decimal(24,8)``;
    with a count below 10^13 the product fits 38 digits at full scale. (Left
    to the default types the product would be ``decimal(46,8)``, which Spark
    narrows by rounding to six decimals.)
    """
    return (price * price).cast("decimal(24,8)") * count.cast("decimal(13,0)")


def price_distribution(df: DataFrame, keys: Sequence[str], fractions: Sequence[float] = (0.5,),
                       sample: bool = False) -> DataFrame:
    """Exact statistics per group from price value counts.

    First ``(keys, price)`` -> count: a shuffle keyed by price as well, so a
    group holding a third of all rows is spread over many tasks and its
    repeated prices are combined map-side. Then, per group, the statistics
    are read off at most one row per distinct price: ``n``, ``_sum`` (exact
    decimal), ``mean``, ``stddev`` (population, or sample), ``min_price``,
    ``max_price`` and ``q`` -- the ``fractions`` quantiles, interpolated
    linearly between neighbouring sorted prices (``percentile`` with the
    counts as frequencies), so 0.5 gives the exact median.
    """
    counts = df.groupBy(*keys, "price").agg(F.count(F.lit(1)).alias("_c"))
    price, c = F.col("price"), F.col("_c")
    stats = counts.groupBy(*keys).agg(
        F.sum(c).alias("n"), F.sum(price * c).alias("_sum"), F.sum(squares_times(price, c)).alias("_sq"),
        F.min(price).alias("_min"), F.max(price).alias("_max"),
        F.percentile(price, F.array(*[F.lit(f) for f in fractions]), c).alias("q"))
    return stats.select(
        *keys, "n", "_sum", mean_from("_sum", "n").alias("mean"),
        stddev_from_sums(F.col("n"), F.col("_sum"), F.col("_sq"), sample).alias("stddev"),
        F.col("_min").cast("double").alias("min_price"), F.col("_max").cast("double").alias("max_price"),
        "q")
