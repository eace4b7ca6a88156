"""The download folder: finished files, ZIP members and landed rows."""

import datetime as dt
import io
import zipfile

from fuelscope.plans.landing import landed_rows, landing_ingest_job, read_rejected
from fuelscope.schema import SURVEY_HEADER
from fuelscope.session import fresh_work_dir

# Survey lines made up for the test (invented stations, tax ids and addresses).
ROW = "SE;SP;SANTOS;POSTO A;00.000.001/0001-01;RUA X;10;;CENTRO;11000-000;DIESEL;01/02/2021;5,49;;R$ / litro;ALFA"
QUOTED = 'SE;SP;SANTOS;"POSTO; FILIAL";00.000.002/0001-02;RUA X;10;;CENTRO;11000-000;DIESEL;01/02/2021;n/d;;R$ / litro;'


def _zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def _files(spark, files):
    rows = [(path, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), len(content), bytearray(content))
            for i, (path, content) in enumerate(files)]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def _folder(spark):
    csv_crlf = ("﻿" + SURVEY_HEADER + "\r\n" + ROW + "\r\n\r\n" + SURVEY_HEADER + "\r\n").encode()
    member = (SURVEY_HEADER + "\n" + ROW + "\n" + QUOTED).encode()
    return _files(spark, [
        ("/d/a.csv", csv_crlf),
        ("/d/b.zip", _zip({"p1.csv": member, "p2.csv": member, "LEIAME.txt": b"leia"})),
        ("/d/c.csv.part", csv_crlf[:40]), ("/d/D.CSV", csv_crlf), ("/d/e.json", b"{}"),
        # broken.zip is deliberately corrupt bytes, made up for the test.
        ("/d/empty.csv", b""), ("/d/broken.zip", b"PK not a zip"),
        ("/d/bad.csv", b"Estado;Cidade\n" + ROW.encode()),
    ])


def test_landed_rows(spark):
    rows = sorted((r.source_path, r.member or "", r.line_no, r.station, r.price)
                  for r in landed_rows(_folder(spark)).collect())
    assert [(p, m, n) for p, m, n, _, _ in rows] == [
        ("/d/a.csv", "", 2), ("/d/b.zip", "p1.csv", 2), ("/d/b.zip", "p1.csv", 3),
        ("/d/b.zip", "p2.csv", 2), ("/d/b.zip", "p2.csv", 3)]
    assert rows[2][3] == "POSTO; FILIAL" and rows[2][4] is None and float(rows[0][4]) == 5.49


def test_relanded_file_replaces_rows(spark):
    table = fresh_work_dir(spark, "test-landed")
    landing_ingest_job(spark, _folder(spark), table)
    header_only = _files(spark, [("/d/a.csv", (SURVEY_HEADER + "\n").encode())]).selectExpr(
        "path", "modification_time + INTERVAL 30 DAYS AS modification_time", "length", "content")
    landed = landing_ingest_job(spark, header_only, table)
    assert sorted({r.source_path for r in landed.collect()}) == ["/d/b.zip"]


def test_rejected_downloads_are_stored_with_the_landed_rows(spark):
    table = fresh_work_dir(spark, "test-landed")
    landing_ingest_job(spark, _folder(spark), table)
    assert sorted(tuple(r) for r in read_rejected(spark, table).collect()) == [
        ("/d/bad.csv", None, "bad header"), ("/d/broken.zip", None, "bad archive")]
    good = _files(spark, [("/d/bad.csv", (SURVEY_HEADER + "\n" + ROW).encode())]).selectExpr(
        "path", "modification_time + INTERVAL 30 DAYS AS modification_time", "length", "content")
    landing_ingest_job(spark, good, table)
    assert [r.source_path for r in read_rejected(spark, table).collect()] == ["/d/broken.zip"]
