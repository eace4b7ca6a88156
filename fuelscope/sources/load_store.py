"""Every load's survey rows in storage, and freeing the superseded ones.

Keeping all loads allows to look back, at the price of storage that grows with every
resubmission. Rows lie in a folder per file and load, so a superseded load is freed by
removing its folders; nothing is rewritten and the current rows are not touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelscope.operators.current import latest_loads
from fuelscope.session import fresh_work_dir, small_scans, written


class LoadStore:
    """The rows of all loads of ``records`` in a new folder, which only this store writes and removes from."""

    def __init__(self, records: DataFrame) -> None:
        self.spark: SparkSession = records.sparkSession
        self.schema = records.schema
        self._path = fresh_work_dir(self.spark, "load-store")
        with small_scans(self.spark):
            (records.sortWithinPartitions("file_name", "load_id", "product", "state")
             .write.partitionBy("file_name", "load_id").parquet(self._path))

    def rows(self) -> DataFrame:
        """All rows that are still stored."""
        return self.spark.read.schema(self.schema).parquet(self._path).select(self.schema.fieldNames())

    def remove_superseded(self, manifest: DataFrame) -> DataFrame:
        """Remove the rows of every load but each file's latest; report per file what stays and what went.

        Returns ``file_name``, ``kept_load_id`` (the latest load, also when it brought no
        rows; NULL for a file that the manifest lacks), ``kept_rows``, ``removed_loads``
        and ``removed_rows``. A run that was interrupted is completed by the next one.
        """
        latest = latest_loads(manifest).select("file_name", F.col("load_id").alias("kept_load_id"))
        loads = (self.rows().groupBy("file_name", "load_id").agg(F.count("*").alias("rows"))
                 .join(latest, "file_name", "left")
                 .withColumn("stays", F.col("load_id").eqNullSafe(F.col("kept_load_id"))))
        # Written first: the report describes rows that are about to go.
        loads = written(loads, "stored-loads")
        folders = (self.rows().select("file_name", "load_id", F.regexp_extract("_metadata.file_path", "^(.*)/[^/]+$", 1).alias("folder"))
                   .distinct().join(loads.where("NOT stays").select("file_name", "load_id"), ["file_name", "load_id"], "left_semi"))
        jvm, root = self.spark._jvm, self._path.rstrip("/").rpartition("/")[2]
        for row in written(folders.select("folder"), "superseded-folders").toLocalIterator():
            if f"/{root}/file_name=" not in row.folder:
                raise ValueError(f"{row.folder} is not part of this store")
            path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(row.folder))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        gone = ~F.col("stays")
        return loads.groupBy("file_name").agg(
            F.max("kept_load_id").alias("kept_load_id"), F.coalesce(F.sum(F.when(~gone, F.col("rows"))), F.lit(0)).alias("kept_rows"),
            F.count_if(gone).alias("removed_loads"), F.coalesce(F.sum(F.when(gone, F.col("rows"))), F.lit(0)).alias("removed_rows"))
