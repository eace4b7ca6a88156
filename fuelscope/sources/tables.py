"""Reading the survey tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``.

    Plans select the columns they need, so Parquet reads only those columns
    and receives the plans' filters as pushed-down predicates.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
