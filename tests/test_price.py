"""Price parsing: both parsers on the hand-typed forms found in survey files."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fuelscope.functions.price import parse_price, parse_price_dot_only

NBSP = " "

# (raw, default parse, dot-only parse)
CASES = [
    ("5,49", "5.49", None), ("5.49", "5.49", "5.49"), ("R$ 5,49", "5.49", None),
    ("R$ 5.49", "5.49", "5.49"), ("$5.49", None, "5.49"), ("-1,5", "-1.5", None),
    ("0", "0", "0"), ("1.234,56", None, None), ("NaN", None, None), ("inf", None, None),
    ("1e3", None, None), ("5e0", None, None), ("1_0", None, None), ("n/d", None, None),
    ("", None, None), (None, None, None), (" 5.49 ", "5.49", "5.49"),
    ("5,49" + NBSP, "5.49", None), ("R$5,49", "5.49", None), ("4,279", "4.279", None),
    ("3,50005", "3.5001", None), ("+2.5", "2.5", "2.5"), (".5", "0.5", "0.5"), ("5.", "5", "5"),
    ("-", None, None), ("99999999.9999", "99999999.9999", "99999999.9999"),
    ("100000000", None, None), ("R$ R$ 5", "5", "5"), ("0,00", "0", None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "raw string")
    rows = df.select("raw", parse_price("raw").alias("a"), parse_price_dot_only("raw").alias("b")).collect()
    return {r.raw: (r.a, r.b) for r in rows}


@pytest.mark.parametrize("raw,default,dot_only", CASES)
def test_both_parsers(parsed, raw, default, dot_only):
    a, b = parsed[raw]
    assert a == (Decimal(default) if default is not None else None)
    assert b == (Decimal(dot_only) if dot_only is not None else None)


def test_parse_does_not_depend_on_row(spark):
    values = ["5,49", "n/d", "R$ 4.10", None] * 50
    df = spark.createDataFrame([(v,) for v in values], "raw string").repartition(7)
    per_value = df.groupBy("raw").agg(F.countDistinct(parse_price("raw")).alias("k"))
    assert all(r.k <= 1 for r in per_value.collect())
