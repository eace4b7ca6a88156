"""The survey questions.

0. Mean price of one product in one state (``state_product_mean``).
1. Count, mean, median and standard deviation per product (``product_stats``).
2. The k stations of one state with the highest mean, per product (``top_stations``).
3. The state with the highest mean, per product (``top_state``).
4. The highest price per brand in one state (``brand_max_price``).
5. The cities with the highest and lowest mean of one product (``city_extremes``).
6. The k districts of one city with the highest mean, per product (``top_districts``).

Each takes survey rows with a ``price`` column -- clean observations, or
priced rows where an invalid price is NULL (see :mod:`fuelscope.plans.survey`)
-- and ignores rows without a valid price. Each filters its keys first and
only then drops invalid prices, so the price parse runs only on matching
rows. Each returns a small DataFrame. The literals of the questions (``SP``,
``RECIFE``, the products, k = 3) are parameters with those defaults, and all
matching is exact and case-sensitive. Every question is one plan over one
scan: filters and the needed columns reach the Parquet reader, groups are
combined before the shuffle, and ranking never sorts all groups.

Variants: ``round_to=2`` ranks means rounded half away from zero to cents,
``sample=True`` uses the sample standard deviation, ``keep_unbranded=True``
groups missing brands under ``SEM BANDEIRA``, and
:func:`product_median_approx` gives the approximate median (always an
observed price).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelscope.operators.aggregates import (mean_from, n_rows, price_distribution,
                                            rounded_mean_from)
from fuelscope.operators.ranking import best_per_group, extremes, top_k
from fuelscope.plans.survey import load_priced, valid_price
from fuelscope.schema import (ALL_PRODUCTS, DIESEL_PRODUCTS, TOP_STATION_PRODUCTS,
                              UNBRANDED_LABEL)


def _group_means(df: DataFrame, keys: Sequence[str], round_to: int | None) -> DataFrame:
    sums = df.groupBy(*keys).agg(F.sum("price").alias("_sum"), n_rows().alias("n"))
    mean = mean_from("_sum", "n") if round_to is None else rounded_mean_from("_sum", "n", round_to)
    return sums.select(*keys, mean.alias("avg_price"), "n")


def _requested(spark: SparkSession, products: Sequence[str]) -> DataFrame:
    """The requested products as a one-column DataFrame, built in the JVM."""
    values = F.array(*[F.lit(p) for p in dict.fromkeys(products)]).cast("array<string>")
    return spark.range(1).select(F.explode(values).alias("product"))


def state_product_mean(clean: DataFrame, state: str = "SP", product: str = "DIESEL") -> DataFrame:
    """Question 0: ``avg_price, n`` of one product in one state (NULL mean when n = 0)."""
    rows = valid_price(clean.filter((F.col("state") == state) & (F.col("product") == product)))
    return rows.agg(mean_from(F.sum("price"), n_rows()).alias("avg_price"),
                    n_rows().alias("n"))


def product_stats(clean: DataFrame, products: Sequence[str] = tuple(ALL_PRODUCTS),
                  sample: bool = False) -> DataFrame:
    """Question 1: ``product, n, avg_price, median_price, stddev_price``.

    One row per requested product; a product without rows, and a statistic
    that is undefined, reports 0.0. The deviation is the population one, or
    the sample one with ``sample=True``.
    """
    rows = valid_price(clean.filter(F.col("product").isin(list(products))))
    stats = price_distribution(rows, ["product"], sample=sample)
    joined = _requested(clean.sparkSession, products).join(stats, "product", "left")
    zero = F.lit(0.0)
    return joined.select(
        "product",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("mean", zero).alias("avg_price"),
        F.coalesce(F.col("q")[0], zero).alias("median_price"),
        F.coalesce("stddev", zero).alias("stddev_price"))


def product_median_approx(clean: DataFrame, products: Sequence[str] = tuple(ALL_PRODUCTS),
                          accuracy: int = 20_000) -> DataFrame:
    """Question 1's median as a quantile sketch: ``product, n, median_approx``.

    ``percentile_approx`` returns an observed price whose rank is within
    ``n / accuracy`` of the middle; the sketches are merged across
    partitions, so no group is gathered whole.
    """
    stats = (valid_price(clean.filter(F.col("product").isin(list(products))))
             .groupBy("product")
             .agg(n_rows().alias("n"),
                  F.percentile_approx("price", 0.5, accuracy).cast("double").alias("median_approx")))
    joined = _requested(clean.sparkSession, products).join(stats, "product", "left")
    return joined.select("product", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                         F.coalesce("median_approx", F.lit(0.0)).alias("median_approx"))


def top_stations(clean: DataFrame, state: str = "SP",
                 products: Sequence[str] = tuple(TOP_STATION_PRODUCTS), k: int = 3,
                 round_to: int | None = None) -> DataFrame:
    """Question 2: ``product, rank, station, avg_price`` for the k best stations."""
    rows = valid_price(clean.filter((F.col("state") == state) & F.col("product").isin(list(products))))
    means = _group_means(rows, ["product", "station"], round_to)
    return top_k(means, ["product"], "avg_price", "station", k).select(
        "product", "rank", "station", "avg_price")


def top_state(clean: DataFrame, products: Sequence[str] = tuple(DIESEL_PRODUCTS),
              round_to: int | None = None) -> DataFrame:
    """Question 3: ``product, state, avg_price``, the state with the highest mean."""
    rows = valid_price(clean.filter(F.col("product").isin(list(products))))
    means = _group_means(rows, ["product", "state"], round_to)
    return best_per_group(means, ["product"], "avg_price", "state").select(
        "product", "state", "avg_price")


def brand_max_price(clean: DataFrame, state: str = "SP", keep_unbranded: bool = False) -> DataFrame:
    """Question 4: ``brand, max_price`` over all products of one state.

    Rows without a brand are left out, or with ``keep_unbranded`` grouped
    (with empty brands) under ``SEM BANDEIRA``.
    """
    rows = clean.filter(F.col("state") == state)
    if keep_unbranded:
        label = F.when(F.col("brand").isNull() | (F.col("brand") == ""), F.lit(UNBRANDED_LABEL))
        rows = rows.withColumn("brand", label.otherwise(F.col("brand")))
    else:
        rows = rows.filter(F.col("brand").isNotNull())
    return valid_price(rows).groupBy("brand").agg(F.max("price").cast("double").alias("max_price"))


def city_extremes(clean: DataFrame, product: str = "DIESEL", round_to: int | None = None) -> DataFrame:
    """Question 5: ``extreme, city, avg_price`` for the highest and lowest mean.

    Cities are grouped by name alone, across states.
    """
    means = _group_means(valid_price(clean.filter(F.col("product") == product)), ["city"], round_to)
    return extremes(means, [], "avg_price", "city").select("extreme", "city", "avg_price")


def top_districts(clean: DataFrame, city: str = "RECIFE",
                  products: Sequence[str] = tuple(DIESEL_PRODUCTS), k: int = 3,
                  round_to: int | None = None) -> DataFrame:
    """Question 6: ``product, rank, district, avg_price`` for one city (any state)."""
    rows = valid_price(clean.filter((F.col("city") == city) & F.col("product").isin(list(products))))
    means = _group_means(rows, ["product", "district"], round_to)
    return top_k(means, ["product"], "avg_price", "district", k).select(
        "product", "rank", "district", "avg_price")


def product_quartiles(clean: DataFrame) -> DataFrame:
    """Exact quartiles and range for every product label (NULL is a label).

    ``q1, q2, q3`` interpolate linearly between neighbouring sorted prices,
    so ``q2`` is the exact median.
    """
    stats = price_distribution(valid_price(clean), ["product"], fractions=(0.25, 0.5, 0.75))
    return stats.select("product", "n", "min_price", F.col("q")[0].alias("q1"),
                        F.col("q")[1].alias("q2"), F.col("q")[2].alias("q3"), "max_price")


# Table-level entry points: each reads the tables in ``base_dir``.

def state_product_mean_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return state_product_mean(load_priced(spark, base_dir))


def product_stats_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_stats(load_priced(spark, base_dir))


def product_stats_sample_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Question 1 with the sample standard deviation (0.0 where undefined)."""
    return product_stats(load_priced(spark, base_dir), sample=True)


def product_median_approx_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_median_approx(load_priced(spark, base_dir))


def top_stations_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_stations(load_priced(spark, base_dir))


def top_stations_rounded_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Question 2 ranking station means rounded half away from zero to cents."""
    return top_stations(load_priced(spark, base_dir), round_to=2)


def top_state_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_state(load_priced(spark, base_dir))


def top_state_rounded_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Question 3 choosing the highest state mean rounded to cents."""
    return top_state(load_priced(spark, base_dir), round_to=2)


def brand_max_price_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return brand_max_price(load_priced(spark, base_dir))


def brand_max_price_unbranded_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Question 4 keeping missing and empty brands as SEM BANDEIRA."""
    return brand_max_price(load_priced(spark, base_dir), keep_unbranded=True)


def city_extremes_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return city_extremes(load_priced(spark, base_dir))


def city_extremes_rounded_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Question 5 on city means rounded to cents."""
    return city_extremes(load_priced(spark, base_dir), round_to=2)


def top_districts_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_districts(load_priced(spark, base_dir))


def top_districts_rounded_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Question 6 ranking district means rounded to cents."""
    return top_districts(load_priced(spark, base_dir), round_to=2)


def product_quartiles_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_quartiles(load_priced(spark, base_dir))


# Reference SQL (DuckDB) for the questions, over the clean rows defined in
# fuelscope.plans.survey. Means are sum / n; rounded means use exact integer
# arithmetic on the sum in units of 10^-4.

def _with_clean(select: str) -> str:
    from fuelscope.plans.survey import CLEAN_ROWS_CTE
    return f"WITH {CLEAN_ROWS_CTE} {select}"


MEAN_SQL = "CAST(CAST(sum(price) * 10000 AS HUGEINT) AS DOUBLE) / (10000 * count(*))"
CENTS_MEAN_SQL = ("(sign(sum(price)) * ((2 * CAST(abs(sum(price)) * 10000 AS HUGEINT) + 100 * count(*))"
                  " // (200 * count(*))) / 100.0)")

STATE_PRODUCT_MEAN_SQL = _with_clean(f"""
SELECT {MEAN_SQL} AS avg_price, count(*) AS n FROM clean WHERE state = 'SP' AND product = 'DIESEL'
""")


def _product_stats_sql(stddev: str) -> str:
    return _with_clean(f"""
, req(product) AS (VALUES ('GASOLINA'), ('ETANOL'), ('DIESEL'), ('DIESEL S10')),
s AS (SELECT product, count(*) AS n, {MEAN_SQL} AS avg_price,
             median(CAST(price AS DOUBLE)) AS median_price,
             {stddev}(CAST(price AS DOUBLE)) AS stddev_price
      FROM clean WHERE product IN (SELECT product FROM req) GROUP BY product)
SELECT req.product, coalesce(n, 0) AS n, coalesce(avg_price, 0.0) AS avg_price,
       coalesce(median_price, 0.0) AS median_price, coalesce(stddev_price, 0.0) AS stddev_price
FROM req LEFT JOIN s USING (product)
""")


PRODUCT_STATS_SQL = _product_stats_sql("stddev_pop")
PRODUCT_STATS_SAMPLE_SQL = _product_stats_sql("stddev_samp")


def _top_sql(where: str, key: str, mean: str, k: int) -> str:
    return _with_clean(f"""
SELECT product, rank, {key}, avg_price FROM (
  SELECT product, {key}, avg_price,
         CAST(row_number() OVER (PARTITION BY product ORDER BY avg_price DESC, {key} ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT product, {key}, {mean} AS avg_price FROM clean WHERE {where} GROUP BY product, {key}))
WHERE rank <= {k}
""")


TOP_STATIONS_SQL = _top_sql("state = 'SP' AND product IN ('GASOLINA', 'ETANOL', 'DIESEL')",
                            "station", MEAN_SQL, 3)
TOP_STATIONS_ROUNDED_SQL = _top_sql("state = 'SP' AND product IN ('GASOLINA', 'ETANOL', 'DIESEL')",
                                    "station", CENTS_MEAN_SQL, 3)
TOP_DISTRICTS_SQL = _top_sql("city = 'RECIFE' AND product IN ('DIESEL', 'DIESEL S10')",
                             "district", MEAN_SQL, 3)
TOP_DISTRICTS_ROUNDED_SQL = _top_sql("city = 'RECIFE' AND product IN ('DIESEL', 'DIESEL S10')",
                                     "district", CENTS_MEAN_SQL, 3)


def _top_state_sql(mean: str) -> str:
    return _with_clean(f"""
SELECT product, state, avg_price FROM (
  SELECT product, state, avg_price,
         row_number() OVER (PARTITION BY product ORDER BY avg_price DESC, state ASC NULLS LAST) AS rn
  FROM (SELECT product, state, {mean} AS avg_price FROM clean
        WHERE product IN ('DIESEL', 'DIESEL S10') GROUP BY product, state))
WHERE rn = 1
""")


TOP_STATE_SQL = _top_state_sql(MEAN_SQL)
TOP_STATE_ROUNDED_SQL = _top_state_sql(CENTS_MEAN_SQL)

BRAND_MAX_PRICE_SQL = _with_clean("""
SELECT brand, CAST(max(price) AS DOUBLE) AS max_price FROM clean
WHERE state = 'SP' AND brand IS NOT NULL GROUP BY brand
""")

BRAND_MAX_PRICE_UNBRANDED_SQL = _with_clean("""
SELECT CASE WHEN brand IS NULL OR brand = '' THEN 'SEM BANDEIRA' ELSE brand END AS brand,
       CAST(max(price) AS DOUBLE) AS max_price
FROM clean WHERE state = 'SP' GROUP BY 1
""")


def _city_extremes_sql(mean: str) -> str:
    return _with_clean(f"""
, m AS (SELECT city, {mean} AS avg_price FROM clean WHERE product = 'DIESEL' GROUP BY city)
SELECT * FROM (SELECT 'max' AS extreme, city, avg_price FROM m ORDER BY avg_price DESC, city ASC NULLS LAST LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'min' AS extreme, city, avg_price FROM m ORDER BY avg_price ASC, city ASC NULLS LAST LIMIT 1)
""")


CITY_EXTREMES_SQL = _city_extremes_sql(MEAN_SQL)
CITY_EXTREMES_ROUNDED_SQL = _city_extremes_sql(CENTS_MEAN_SQL)

PRODUCT_QUARTILES_SQL = _with_clean("""
SELECT product, count(*) AS n, CAST(min(price) AS DOUBLE) AS min_price,
       quantile_cont(CAST(price AS DOUBLE), 0.25) AS q1,
       quantile_cont(CAST(price AS DOUBLE), 0.5) AS q2,
       quantile_cont(CAST(price AS DOUBLE), 0.75) AS q3,
       CAST(max(price) AS DOUBLE) AS max_price
FROM clean GROUP BY product
""")
