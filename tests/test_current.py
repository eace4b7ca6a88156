"""Applying loads: which rows are current, in memory and on disk."""

from fuelscope.operators.current import latest_loads
from fuelscope.plans.survey import current_rows
from tests.helpers import RECORD_DDL, manifest, record, sorted_rows


def _records(spark):
    # Loads and rows made up for the test.
    rows = [
        record(1, "a.csv", city="X", price_raw="1,00"),
        record(1, "a.csv", city="Y", price_raw="2,00"),
        record(2, "a.csv", city="X", price_raw="1,50"),   # a.csv reloaded
        record(2, "a.csv", city="X", price_raw="1,50"),   # repeated row stays repeated
        record(1, "b.csv", city="Z", price_raw="3,00"),
        # b.csv's later load 3 is a header only: no rows
        record(7, "c.csv", city="W", price_raw="4,00"),   # load 7 is earlier in time than 5
        record(5, "c.csv", city="V", price_raw="5,00"),
        record(9, "d.csv", city="Q", price_raw="6,00"),   # not in the manifest
    ]
    return spark.createDataFrame(rows, RECORD_DDL)


def _manifest(spark):
    return manifest(spark, [
        (1, "a.csv", "2021-01-01 00:00:00"), (1, "b.csv", "2021-01-01 00:00:00"),
        (2, "a.csv", "2021-02-01 00:00:00"), (3, "b.csv", "2021-03-01 00:00:00"),
        (7, "c.csv", "2021-01-05 00:00:00"), (5, "c.csv", "2021-01-09 00:00:00"),
        (8, "e.csv", "2021-01-09 00:00:00"), (6, "e.csv", "2021-01-09 00:00:00"),
    ])


EXPECTED = [("a.csv", 2, "X"), ("a.csv", 2, "X"), ("c.csv", 5, "V")]


def test_latest_load_ties_go_to_greater_id(spark):
    latest = {r.file_name: r.load_id for r in latest_loads(_manifest(spark)).collect()}
    assert latest == {"a.csv": 2, "b.csv": 3, "c.csv": 5, "e.csv": 8}


def test_current_rows(spark):
    got = current_rows(_records(spark), _manifest(spark)).select("file_name", "load_id", "city")
    assert sorted_rows(got) == EXPECTED
