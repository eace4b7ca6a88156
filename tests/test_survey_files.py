"""Reading survey CSV files and landing folders from disk with Spark's own readers."""

import os

import pytest
from pyspark.sql import functions as F
from fuelscope.plans.survey import clean_observations
from fuelscope.schema import SURVEY_HEADER
from fuelscope.session import fresh_work_dir
from fuelscope.sources.survey_files import read_survey_csv, read_survey_text

# A survey line made up for the test (invented station, tax id and address).
ROW = 'SE;SP;SANTOS;"POSTO; A";00.000.001/0001-01;RUA X;10;;CENTRO;11000-000;DIESEL;01/02/2021;5,49;;R$ / litro;ALFA'


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
        out.write(text)


def test_read_csv_files(spark):
    folder = fresh_work_dir(spark, "t-csv")
    _write(folder, "a.csv", "﻿" + SURVEY_HEADER + "\r\n" + ROW + "\r\n\r\n" + ROW + "\r\n")
    _write(folder, "b.csv", SURVEY_HEADER + "\n" + ROW + "\n" + SURVEY_HEADER + "\nSE;PE;RECIFE;X\n")
    rows = read_survey_csv(spark, f"{folder}/*.csv")
    assert rows.count() == 5
    assert {r.station for r in rows.collect()} >= {"POSTO; A", "X"}
    record_like = rows.withColumn("load_id", F.lit(1).cast("bigint"))
    assert clean_observations(record_like).count() == 3          # header copy and short row drop
    lines = read_survey_text(spark, f"{folder}/*.csv")
    assert lines.filter(F.col("file_name") == "b.csv").count() == 4


def test_read_csv_rejects_other_header(spark):
    folder = fresh_work_dir(spark, "t-csv-bad")
    _write(folder, "a.csv", SURVEY_HEADER + "\n" + ROW + "\n")
    _write(folder, "c.csv", SURVEY_HEADER.replace("Bairro", "Distrito") + "\n" + ROW + "\n")
    with pytest.raises(Exception, match="c.csv"):
        read_survey_csv(spark, f"{folder}/*.csv").collect()
