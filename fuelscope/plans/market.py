"""Market structure: resale margins, brand premiums and price spread within cities.

These go beyond the survey questions but read the same survey rows:
the purchase price column (``Valor de Compra``), the distributor brand and
the retailer tax id. All are grouped aggregates combined before their
shuffle, plus windows over the (much smaller) aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelscope.functions.price import parse_price
from fuelscope.operators.aggregates import mean_from, n_rows, with_totals
from fuelscope.plans.survey import CLEAN_ROWS_CTE, load_clean, price_parse_sql

# The brand label the survey uses for unbranded ("white flag") retailers.
UNBRANDED_BRAND = "BRANCA"


def resale_margin_by_brand(priced: DataFrame) -> DataFrame:
    """Per (brand, product): rows with both prices valid, mean sale and purchase price, mean margin.

    The margin is sale price minus purchase price; sums are exact decimals.
    """
    purchase = parse_price("purchase_price_raw")
    both = priced.withColumn("purchase", purchase).filter(F.col("purchase").isNotNull())
    sums = both.groupBy("brand", "product").agg(
        n_rows().alias("n"), F.sum("price").alias("_sale"), F.sum("purchase").alias("_buy"))
    return sums.select("brand", "product", "n",
                       mean_from("_sale", "n").alias("avg_sale"),
                       mean_from("_buy", "n").alias("avg_purchase"),
                       mean_from(F.col("_sale") - F.col("_buy"), F.col("n")).alias("avg_margin"))


def brand_premium_by_state(clean: DataFrame) -> DataFrame:
    """Per (state, product, brand): the brand's mean minus the unbranded mean there.

    Unbranded is the brand label ``BRANCA``; missing brands are left out.
    ``premium`` is NULL where the state has no unbranded rows of the product.
    """
    branded = clean.filter(F.col("brand").isNotNull())
    sums = branded.groupBy("state", "product", "brand").agg(
        n_rows().alias("n"), F.sum("price").alias("_sum"))
    is_white = F.col("brand") == UNBRANDED_BRAND
    with_white = with_totals(sums, ["state", "product"], _w_sum=F.sum(F.when(is_white, F.col("_sum"))),
                             _w_n=F.sum(F.when(is_white, F.col("n"))))
    brand_mean = mean_from("_sum", "n")
    white_mean = mean_from("_w_sum", "_w_n")
    return (with_white.filter(~is_white)
            .select("state", "product", "brand", "n", brand_mean.alias("avg_price"),
                    white_mean.alias("unbranded_avg_price"),
                    (brand_mean - white_mean).alias("premium")))


def price_dispersion_by_city(priced: DataFrame) -> DataFrame:
    """Per (state, city, product): retailers, and the lowest, highest and spread of their means."""
    per_station = (priced.filter(F.col("station_tax_id").isNotNull())
                   .groupBy("state", "city", "product", "station_tax_id")
                   .agg(F.sum("price").alias("_sum"), n_rows().alias("_n"))
                   .withColumn("_mean", mean_from("_sum", "_n")))
    spread = per_station.groupBy("state", "city", "product").agg(
        n_rows().alias("stations"), F.sum("_n").alias("n"),
        F.min("_mean").alias("min_station_mean"), F.max("_mean").alias("max_station_mean"))
    return spread.withColumn("spread", F.col("max_station_mean") - F.col("min_station_mean"))


def resale_margin_by_brand_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return resale_margin_by_brand(load_clean(spark, base_dir))


def brand_premium_by_state_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return brand_premium_by_state(load_clean(spark, base_dir))


def price_dispersion_by_city_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_dispersion_by_city(load_clean(spark, base_dir))


RESALE_MARGIN_BY_BRAND_SQL = f"""
WITH {CLEAN_ROWS_CTE},
b AS (SELECT brand, product, price, {price_parse_sql('purchase_price_raw')} AS purchase FROM priced)
SELECT brand, product, count(*) AS n, CAST(sum(price) AS DOUBLE) / count(*) AS avg_sale,
       CAST(sum(purchase) AS DOUBLE) / count(*) AS avg_purchase,
       CAST(sum(price) - sum(purchase) AS DOUBLE) / count(*) AS avg_margin
FROM b WHERE purchase IS NOT NULL GROUP BY brand, product
"""

BRAND_PREMIUM_BY_STATE_SQL = f"""
WITH {CLEAN_ROWS_CTE},
s AS (SELECT state, product, brand, count(*) AS n, sum(price) AS total FROM clean
      WHERE brand IS NOT NULL GROUP BY ALL),
w AS (SELECT state, product, total AS w_total, n AS w_n FROM s WHERE brand = 'BRANCA')
SELECT s.state, s.product, s.brand, s.n, CAST(s.total AS DOUBLE) / s.n AS avg_price,
       CAST(w.w_total AS DOUBLE) / w.w_n AS unbranded_avg_price,
       CAST(s.total AS DOUBLE) / s.n - CAST(w.w_total AS DOUBLE) / w.w_n AS premium
FROM s LEFT JOIN w ON s.state IS NOT DISTINCT FROM w.state AND s.product IS NOT DISTINCT FROM w.product
WHERE s.brand <> 'BRANCA'
"""

PRICE_DISPERSION_BY_CITY_SQL = f"""
WITH {CLEAN_ROWS_CTE},
st AS (SELECT state, city, product, station_tax_id, count(*) AS n,
              CAST(sum(price) AS DOUBLE) / count(*) AS m
       FROM priced WHERE station_tax_id IS NOT NULL GROUP BY ALL)
SELECT state, city, product, count(*) AS stations, sum(n) AS n, min(m) AS min_station_mean,
       max(m) AS max_station_mean, max(m) - min(m) AS spread
FROM st GROUP BY state, city, product
"""
