"""Monthly mean prices published as months close.

Survey rows stream in as loads arrive. Each clean row counts under its
collection month; the state per (month, state, product) holds a count and a
decimal sum. The event time is the month's first day, and the watermark
trails the latest month seen by a lateness limit: once the watermark passes
a month, that month is final -- its rows are appended to the output and its
state dropped -- and rows for it that arrive later are too late to count.
With the default limit of 62 days a month closes when rows from two
months later have arrived.

Two forms:

* :func:`monthly_means_stream` is a plain watermarked aggregation over a
  stream of survey rows, for feeds where rows are only ever appended.
* :func:`start_monthly_publisher` works on the stream of loads and honours
  reloads: until a month closes, a reloaded file's earlier rows stop
  counting. It is the form used for the survey loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fuelscope.functions.dates import collection_date
from fuelscope.functions.price import parse_price
from fuelscope.operators.aggregates import mean_from
from fuelscope.plans.loads import batch_rows
from fuelscope.session import fresh_work_dir
from fuelscope.sources.tables import read_table
from fuelscope.sources.versioned_table import read_current, write_versions
from fuelscope.streaming.sources import table_stream


def monthly_means_stream(rows: DataFrame, lateness: str = "62 days") -> DataFrame:
    """Streaming ``month, state, product, n, avg_price`` for append output."""
    priced = rows.select("state", "product", parse_price("price_raw").alias("price"),
                         F.to_timestamp(F.trunc(collection_date("collected_on"), "month")).alias("month"))
    clean = priced.filter(F.col("price").isNotNull() & F.col("month").isNotNull())
    sums = (clean.withWatermark("month", lateness)
            .groupBy("month", "state", "product")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("_sum")))
    return sums.select(F.to_date("month").alias("month"), "state", "product", "n",
                       mean_from("_sum", "n").alias("avg_price"))


def start_monthly_means(rows: DataFrame, output_dir: str, checkpoint: str, lateness: str = "62 days",
                        available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Append closed months to Parquet at ``output_dir``."""
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return (monthly_means_stream(rows, lateness).writeStream.outputMode("append")
            .format("parquet").option("path", output_dir).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


# --- Monthly means over the current survey table, as loads arrive ------------

MONTH_SUMS_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("state", T.StringType()),
    T.StructField("product", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("sum", T.DecimalType(38, 4)),
    T.StructField("file_name", T.StringType()), T.StructField("load_id", T.LongType())])
PUBLISHED_SCHEMA = "month date, state string, product string, n bigint, avg_price double"
SEEN_SCHEMA = "month date"


def _dirs(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    return {"sums": f"{root}/month_sums", "seen": f"{root}/months_seen",
            "published": f"{root}/published"}


def _ensure(spark: SparkSession, path: str, schema: str) -> None:
    """Create an empty Parquet table at ``path`` so that it can always be read."""
    spark.createDataFrame([], schema).write.mode("append").parquet(path)


def publish_batch(records: DataFrame, manifest: DataFrame, root: str, lateness_days: int) -> None:
    """Apply one batch of loads and publish the months it closes.

    1. Per-(file, load) monthly partial sums of the batch's clean rows are
       appended to a table versioned per file, so a reloaded file's earlier
       sums stop counting (a retraction) while its months are open.
    2. The latest collection month seen so far moves the watermark, which
       only ever advances: a month closes once a month at least
       ``lateness_days`` after its first day has been seen.
    3. Newly closed months are aggregated from the current partial sums and
       appended once; a month already published is final, so later rows for
       it are too late and are not counted.
    """
    spark = records.sparkSession
    dirs = _dirs(root)
    for key, schema in (("seen", SEEN_SCHEMA), ("published", PUBLISHED_SCHEMA)):
        _ensure(spark, dirs[key], schema)
    manifest = manifest.persist()
    try:
        # The range of load ids lets the scan skip row groups of other loads.
        least, most = manifest.agg(F.min("load_id"), F.max("load_id")).first()
        rows = batch_rows(records.filter(F.col("load_id").between(least, most)), manifest)
        dated = (rows.select("file_name", "load_id", "state", "product",
                             parse_price("price_raw").alias("price"),
                             F.trunc(collection_date("collected_on"), "month").alias("month"))
                 .filter(F.col("price").isNotNull() & F.col("month").isNotNull()))
        sums = dated.groupBy("file_name", "load_id", "month", "state", "product").agg(
            F.count(F.lit(1)).alias("n"), F.sum("price").cast("decimal(38,4)").alias("sum")).persist()
        log = manifest.select("file_name", "load_id", "loaded_at").distinct()
        write_versions(sums.select(*MONTH_SUMS_SCHEMA.fieldNames()), log, dirs["sums"],
                       key="file_name", version="load_id", foldered=False)
        sums.agg(F.max("month").alias("month")).filter(F.col("month").isNotNull()) \
            .write.mode("append").parquet(dirs["seen"])
        sums.unpersist()
    finally:
        manifest.unpersist()
    # The watermark is one value: the latest month seen, read back as a literal.
    latest = spark.read.schema(SEEN_SCHEMA).parquet(dirs["seen"]).agg(F.max("month")).first()[0]
    if latest is None:
        return
    current = read_current(spark, dirs["sums"], MONTH_SUMS_SCHEMA, key="file_name",
                           version="load_id", order=["loaded_at"])
    published = spark.read.schema(PUBLISHED_SCHEMA).parquet(dirs["published"]).select("month").distinct()
    closed = (current.filter(F.date_add(F.col("month"), lateness_days) <= F.lit(latest))
              .join(published, "month", "left_anti"))
    totals = closed.groupBy("month", "state", "product").agg(
        F.sum("n").alias("n"), F.sum("sum").alias("_sum"))
    (totals.select("month", "state", "product", "n", mean_from("_sum", "n").alias("avg_price"))
     .write.mode("append").parquet(dirs["published"]))


def start_monthly_publisher(loads: DataFrame, records: DataFrame, root: str, checkpoint: str,
                            lateness_days: int = 62, available_now: bool = False,
                            interval: str = "1 minute") -> StreamingQuery:
    """Start publishing closed months from a stream of load-manifest rows."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        publish_batch(records, batch, root, lateness_days)

    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return (loads.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Months published so far: ``month, state, product, n, avg_price``."""
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(_dirs(root)["published"])


def streaming_monthly_means_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the loads of ``base_dir`` through the publisher; return the months closed by the end."""
    root = fresh_work_dir(spark, "monthly-publisher")
    query = start_monthly_publisher(table_stream(spark, base_dir, "load_manifest"),
                                    read_table(spark, base_dir, "survey_records"), root,
                                    f"{root}/checkpoint", available_now=True)
    query.awaitTermination()
    return read_published(spark, root)


def _reference_sql() -> str:
    from fuelscope.plans.trends import MONTHLY_PRODUCT_MEANS_SQL
    return f"""
WITH m AS ({MONTHLY_PRODUCT_MEANS_SQL})
SELECT * FROM m WHERE month + INTERVAL 62 DAY <= (SELECT max(month) FROM m)
"""


# Reference SQL (DuckDB) when the table's loads arrive as one batch: the
# months closed by the latest month seen, from the current rows.
STREAMING_MONTHLY_MEANS_SQL = _reference_sql()
