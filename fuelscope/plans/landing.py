"""Jobs over the download (landing) folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelscope.schema import SURVEY_FIELDS
from fuelscope.session import fresh_work_dir
from fuelscope.sources.landing import (archive_members, download_check, file_lines, finished_downloads,
                                       is_data_line, is_finished, landed_fields, newest_download,
                                       parse_landed_lines, read_downloads, zip_lines)
from fuelscope.sources.tables import read_table
from fuelscope.sources.versioned_table import read_current, write_versions

LANDED_COLUMNS = ["source_path", "member", "line_no", *SURVEY_FIELDS, "price"]

LANDED_SCHEMA = T.StructType(
    [T.StructField("member", T.StringType()), T.StructField("line_no", T.LongType()),
     T.StructField("status", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in SURVEY_FIELDS]
    + [T.StructField("price", T.DecimalType(12, 4)),
       T.StructField("source_path", T.StringType()), T.StructField("version", T.LongType())])


def landed_rows(landing: DataFrame) -> DataFrame:
    """Typed survey rows of every finished CSV file and CSV member of every ZIP."""
    return parse_landed_lines(file_lines(landing)).select(*LANDED_COLUMNS)


def ingest_landing(landing: DataFrame, table_dir: str) -> None:
    """Land the finished files' rows in a table partitioned by source file.

    The version of a file is its modification time, so a re-landed file of
    the same name replaces the earlier rows, also when it now has none. The same
    pass stores each file's report row, which says whether it was read or rejected.
    """
    files = (landing.filter(is_finished(F.col("path")))
             .select(F.col("path").alias("source_path"),
                     F.unix_micros("modification_time").alias("version"), "modification_time"))
    rows = landed_fields(read_downloads(landing).filter((F.col("line_no") == 0) | is_data_line())).join(
        files.select("source_path", "version"), "source_path")
    write_versions(rows.select(*LANDED_SCHEMA.fieldNames()), files, table_dir,
                   key="source_path", version="version")


def _landed(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_current(spark, table_dir, LANDED_SCHEMA, key="source_path", version="version",
                        order=["modification_time"])


def read_landed(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current rows of a landed table written by :func:`ingest_landing`."""
    return _landed(spark, table_dir).filter("line_no > 0").select(*LANDED_COLUMNS)


def read_rejected(spark: SparkSession, table_dir: str) -> DataFrame:
    """``source_path, member, status`` of the current downloads that gave no rows because something is wrong."""
    return (_landed(spark, table_dir).filter("line_no = 0 AND status NOT IN ('ok', 'empty')")
            .select("source_path", "member", "status"))


def landing_ingest_job(spark: SparkSession, landing: DataFrame, table_dir: str) -> DataFrame:
    """Ingest the folder into ``table_dir`` and return the landed rows.

    :func:`read_rejected` then lists the files and members that could not be used.
    """
    ingest_landing(landing, table_dir)
    return read_landed(spark, table_dir)


def _landing(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landing_files")


def finished_downloads_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return finished_downloads(_landing(spark, base_dir))


def newest_download_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return newest_download(_landing(spark, base_dir))


def download_check_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every finished download can be ingested, and how many data lines it has."""
    return download_check(_landing(spark, base_dir))


def zip_scan_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text lines of the CSV members of every ZIP file in the landing table."""
    return zip_lines(_landing(spark, base_dir))


def archive_members_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return archive_members(_landing(spark, base_dir))


def landing_ingest_job_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the landing table into a fresh folder under the shared folder."""
    return landing_ingest_job(spark, _landing(spark, base_dir),
                              fresh_work_dir(spark, "landed"))


FINISHED_DOWNLOADS_SQL = """
SELECT path, modification_time, length FROM landing_files
WHERE suffix(path, '.csv') OR suffix(path, '.zip')
"""
