"""Which load of each survey file is current.

A survey file can be loaded several times; a later load replaces the whole
file, and a load may even bring a header only, emptying the file. The load
that counts is the file's manifest row with the greatest ``loaded_at``, ties
going to the greater ``load_id`` (load ids are not in time order).

The manifest has one row per file per load, so it is tiny next to the
survey rows. Picking the latest load is a partial+final aggregate on it,
and keeping the rows of those loads is a left-semi join: adaptive execution
broadcasts the latest-load table when its measured size is below the
broadcast threshold and falls back to a shuffled join (with skewed file
partitions split) when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_loads(manifest: DataFrame) -> DataFrame:
    """One row per file: ``file_name, load_id, loaded_at, loads``.

    ``loads`` counts the file's manifest rows.
    """
    latest = F.max(F.struct("loaded_at", "load_id"))
    return (manifest.groupBy("file_name")
            .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("loads"))
            .select("file_name",
                    F.col("_latest.load_id").alias("load_id"),
                    F.col("_latest.loaded_at").alias("loaded_at"),
                    "loads"))


def keep_current(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows (with ``load_id`` and ``file_name``) that belong to a current load.

    Rows of superseded loads, and rows whose load is not in the manifest,
    drop out. Columns and repeats are kept unchanged.
    """
    current = latest_loads(manifest).select("load_id", "file_name")
    return rows.join(current, on=["load_id", "file_name"], how="left_semi")
