"""Streaming jobs: several micro-batches, a restart, and the batch answer at the end."""

import datetime as dt
import os
from fuelscope.session import fresh_work_dir
from fuelscope.streaming.monthly import publish_batch
from tests.helpers import RECORD_DDL, manifest, record


def _stage(df, folder, name, mtime):
    """Write one arriving file of the stream; its modification time sets the arrival order."""
    target = os.path.join(folder, name)
    df.coalesce(1).write.parquet(target + ".dir")
    part = next(f for f in os.listdir(target + ".dir") if f.endswith(".parquet"))
    os.link(os.path.join(target + ".dir", part), target + ".parquet")
    os.utime(target + ".parquet", (mtime, mtime))


def test_month_sums_share_files(spark):
    records = spark.createDataFrame([record(i, f"{i}.csv", state=s, product="GNV", price_raw="2,00", collected_on="05/01/2021")
                                     for i in range(30) for s in ("SP", "PE", "RJ")], RECORD_DDL)
    root = fresh_work_dir(spark, "test-month-sums")
    publish_batch(records, manifest(spark, [(i, f"{i}.csv", "2021-02-01 00:00:00") for i in range(30)]), root, 62)
    assert len(spark.read.parquet(f"{root}/month_sums/data").inputFiles()) < 30
