"""Ingesting the download folder continuously.

New files arrive in the folder; the file source hands them over oldest
first, at most a bounded number per micro-batch, and records in the
checkpoint which files it has handed over. Each batch is parsed exactly as
:func:`fuelscope.plans.landing.ingest_landing` does and appended to the
landed table. Writes are idempotent per file version, so a batch replayed
after a crash lands the same rows once: each finished file is processed
exactly once in effect, and a restart resumes after the last batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fuelscope.plans.landing import ingest_landing, read_landed
from fuelscope.session import fresh_work_dir
from fuelscope.streaming.sources import table_stream


def start_landing_stream(files: DataFrame, table_dir: str, checkpoint: str,
                         available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Start landing a stream of files (``path, modification_time, length, content``)."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_landing(batch, table_dir)

    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return (files.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def landing_stream_ingest_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the landing table of ``base_dir`` into a landed table; return its rows."""
    root = fresh_work_dir(spark, "landing-stream")
    query = start_landing_stream(table_stream(spark, base_dir, "landing_files"), f"{root}/landed",
                                 f"{root}/checkpoint", available_now=True)
    query.awaitTermination()
    return read_landed(spark, f"{root}/landed")
