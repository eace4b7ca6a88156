"""Questions 0-6 on the golden rows, with every option."""

import pytest
from pyspark.sql import functions as F

from fuelscope.plans import questions as q
from fuelscope.plans.survey import clean_observations, priced_rows
from tests.helpers import golden_records, sorted_rows


@pytest.fixture(scope="module")
def clean(spark):
    return priced_rows(golden_records(spark)).cache()


def test_invalid_prices_drop(clean):
    assert clean.count() == 14
    assert clean_observations(golden_records(clean.sparkSession)).count() == 14


def test_question_0(clean):
    row = q.state_product_mean(clean).collect()[0]
    assert row.n == 3 and row.avg_price == pytest.approx(5.5)
    empty = q.state_product_mean(clean, state="XX").collect()[0]
    assert empty.n == 0 and empty.avg_price is None


def test_question_1_exact_and_population(clean):
    rows = {r.product: r for r in q.product_stats(clean).collect()}
    assert rows["GASOLINA"].n == 4 and rows["GASOLINA"].avg_price == pytest.approx(6.0)
    assert rows["GASOLINA"].median_price == pytest.approx(5.5)
    assert rows["GASOLINA"].stddev_price == pytest.approx(1.870829, abs=1e-6)
    assert rows["ETANOL"].median_price == pytest.approx(3.5025)
    assert rows["DIESEL"].median_price == pytest.approx(6.0)
    assert rows["DIESEL"].stddev_price == pytest.approx(0.433778, abs=1e-6)
    assert rows["DIESEL S10"].stddev_price == 0.0


def test_question_1_sample_and_missing_product(clean):
    rows = {r.product: r for r in q.product_stats(clean, products=["GASOLINA", "DIESEL S10", "GNV"],
                                                  sample=True).collect()}
    assert rows["GASOLINA"].stddev_price == pytest.approx(2.160247, abs=1e-6)
    assert rows["DIESEL S10"].stddev_price == 0.0
    assert (rows["GNV"].n, rows["GNV"].avg_price, rows["GNV"].median_price) == (0, 0.0, 0.0)


def test_question_1_approximate_median_is_observed(clean):
    rows = {r.product: r.median_approx for r in q.product_median_approx(clean).collect()}
    assert rows["GASOLINA"] == 5.0 and rows["ETANOL"] == 3.501 and rows["DIESEL"] == 6.0


def test_question_2(clean):
    got = sorted_rows(q.top_stations(clean), "product", "rank")
    assert [(p, r, s) for p, r, s, _ in got] == [
        ("DIESEL", 1, "POSTO A"), ("DIESEL", 2, "POSTO C"),
        ("ETANOL", 1, "POSTO B"), ("ETANOL", 2, "POSTO A"),
        ("GASOLINA", 1, "POSTO D"), ("GASOLINA", 2, "POSTO C"), ("GASOLINA", 3, "POSTO B")]


def test_question_2_rounded_ties_go_to_name(clean):
    got = sorted_rows(q.top_stations(clean, round_to=2).filter(F.col("product") == "ETANOL"), "rank")
    assert got == [("ETANOL", 1, "POSTO A", 3.5), ("ETANOL", 2, "POSTO B", 3.5)]


def test_question_3(clean):
    got = sorted_rows(q.top_state(clean), "product")
    assert got == [("DIESEL", "PE", pytest.approx(6.1)), ("DIESEL S10", "PE", 6.5)]


def test_question_4(clean):
    assert sorted_rows(q.brand_max_price(clean), "brand") == [("ALFA", 6.0), ("BETA", 5.0)]
    unbranded = sorted_rows(q.brand_max_price(clean, keep_unbranded=True), "brand")
    assert unbranded == [("ALFA", 6.0), ("BETA", 5.0), ("SEM BANDEIRA", 9.0)]


def test_question_5(clean):
    got = dict((e, (c, v)) for e, c, v in q.city_extremes(clean).collect())
    assert got["max"] == ("RECIFE", pytest.approx(6.1)) and got["min"] == ("SANTOS", 5.0)
    assert q.city_extremes(clean, product="NONE").count() == 0


def test_question_6_null_district_ranks(clean):
    got = sorted_rows(q.top_districts(clean), "product", "rank")
    assert got == [("DIESEL", 1, None, 6.4), ("DIESEL", 2, "PINA", 6.2), ("DIESEL", 3, "TORRE", 6.0),
                   ("DIESEL S10", 1, "PINA", 6.5)]


def test_rounding_is_exact_half_up(spark):
    from fuelscope.operators.aggregates import rounded_mean_from
    df = spark.createDataFrame([("3.5050", 1), ("-3.5050", 1), ("10.0000", 3), ("3.5049", 1)],
                               "s string, n bigint").select(F.col("s").cast("decimal(22,4)").alias("s"), "n")
    got = [r[0] for r in df.select(rounded_mean_from("s", "n")).collect()]
    assert got == [3.51, -3.51, 3.33, 3.5]


def test_answers_do_not_depend_on_partitioning(spark, clean):
    shuffled = clean.repartition(5, "city")
    for build in (q.product_stats, q.top_stations, q.top_state, q.city_extremes, q.top_districts):
        assert sorted_rows(build(clean)) == sorted_rows(build(shuffled))


def test_deviation_and_median_exact_for_four_decimal_prices(spark):
    from fractions import Fraction
    from statistics import median
    from fuelscope.operators.aggregates import price_distribution
    # Made-up prices with four decimals, many repeats.
    prices = ["4.1234", "4.1235", "5.9999", "3.0001", "4.1234", "7.7777", "0.0001"] * 7 + ["6.5432"]
    df = spark.createDataFrame([("X", p) for p in prices], "product string, p string").select(
        "product", F.col("p").cast("decimal(12,4)").alias("price"))
    row = price_distribution(df, ["product"]).collect()[0]
    exact = [Fraction(p) for p in prices]
    mean = sum(exact) / len(exact)
    variance = sum((x - mean) ** 2 for x in exact) / len(exact)
    assert row.stddev == pytest.approx(float(variance) ** 0.5, rel=1e-13)
    assert row.q[0] == pytest.approx(float(median(exact)), rel=1e-15)
    sample = price_distribution(df, ["product"], sample=True).collect()[0]
    assert sample.stddev == pytest.approx(float(variance * len(exact) / (len(exact) - 1)) ** 0.5, rel=1e-13)
