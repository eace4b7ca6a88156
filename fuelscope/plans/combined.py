"""One clean table of all observations: stored loads, text files and the download folder.

The same observation often arrives more than once: repeated in a file, in a file
delivered again under another name, or as a download of a file stored before. Here it
counts once, with the number of its lines and of the files that hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelscope.functions.dates import collection_date
from fuelscope.functions.price import parse_price
from fuelscope.functions.text import empty_to_null, strip_unicode
from fuelscope.operators.aggregates import n_rows
from fuelscope.plans.survey import load_current
from fuelscope.plans.text_scans import load_current_lines
from fuelscope.session import fresh_work_dir
from fuelscope.sources.landing import file_name_of, is_data_line, landed_fields, read_downloads
from fuelscope.sources.results import JobRun
from fuelscope.sources.survey_text import csv_rows
from fuelscope.sources.tables import read_table

TEXT_COLUMNS = ["state", "city", "station", "station_tax_id", "district", "product", "brand"]
_READ = ["file_name", *TEXT_COLUMNS, "collected_on", "price_raw"]


def newest_files(downloads: DataFrame, landing: DataFrame) -> DataFrame:
    """``file_name, source_path`` of the usable CSVs among the downloads, the newest one of each name.

    A CSV is named by its place in its archive, or by its path's last part. Of equal
    times the greatest path wins. ``downloads`` are typed rows with their report rows.
    """
    times = landing.select(F.col("path").alias("source_path"), "modification_time")
    return (downloads.filter("line_no = 0 AND status = 'ok'").select("source_path", "file_name")
            .join(times, "source_path").groupBy("file_name")
            .agg(F.max(F.struct("modification_time", "source_path")).alias("_newest"))
            .select("file_name", F.col("_newest.source_path").alias("source_path")))


def distinct_observations(rows: DataFrame) -> DataFrame:
    """Each distinct priced observation with ``copies`` (its lines) and ``files`` (that hold it).

    Case and outer white space of texts make no difference; empty texts are null.
    Lines are counted per file first, so a row that many files repeat spreads over tasks.
    """
    texts = [empty_to_null(F.upper(strip_unicode(F.col(c)))).alias(c) for c in TEXT_COLUMNS]
    clean = rows.select("file_name", *texts, collection_date("collected_on").alias("collected_date"),
                        parse_price("price_raw").alias("price")).filter("price IS NOT NULL")
    key = [*TEXT_COLUMNS, "collected_date", "price"]
    return (clean.groupBy("file_name", *key).agg(n_rows().alias("_lines"))
            .groupBy(*key).agg(F.sum("_lines").alias("copies"), n_rows().alias("files")))


def combined_survey_job(current: DataFrame, lines: DataFrame, landing: DataFrame, output_dir: str) -> DataFrame:
    """Combine current survey rows, current text lines and downloads; returns the combined table.

    A download replaces stored and text files of its name, also when it has no data
    lines. Writes three tables that replace those of an earlier run together:
    ``observations``, ``rejected`` (downloads that could not be used, with their status)
    and ``downloads`` (their typed lines, so that archives are expanded once).
    """
    with JobRun(current.sparkSession, output_dir) as run:
        wanted = (F.col("line_no") == 0) | is_data_line()
        downloads = run.write("downloads", landed_fields(read_downloads(landing).filter(wanted)).withColumn(
            "file_name", F.coalesce("member", file_name_of(F.col("source_path")))))
        run.write("rejected", downloads.filter("line_no = 0 AND status NOT IN ('ok', 'empty')")
                  .select("source_path", "member", "status"))
        newest = newest_files(downloads, landing)
        landed = downloads.filter("line_no > 0").join(newest, ["file_name", "source_path"], "left_semi")
        stored = current.select(*_READ).unionByName(csv_rows(lines).select(*_READ))
        kept = stored.join(newest, "file_name", "left_anti")
        return run.write("observations", distinct_observations(kept.unionByName(landed.select(*_READ))))


def combined_survey_job_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Combine the survey tables and the download folder of ``base_dir`` under the shared folder."""
    return combined_survey_job(load_current(spark, base_dir), load_current_lines(spark, base_dir),
                               read_table(spark, base_dir, "landing_files"), fresh_work_dir(spark, "combined"))
