"""Survey CSV files read straight from a folder (or any Hadoop path glob).

:func:`read_survey_csv` is Spark's splittable CSV reader with the 16 header
names as an all-string schema and ``enforceSchema=false``, so every file's
header is checked against the expected names (a file with other or
reordered columns fails the read instead of being read by position). A
UTF-8 byte-order mark and CRLF line ends are handled by the reader, and
blank lines are skipped. A header repeated inside a file stays a row; its
price (``Valor de Venda``) is not a number, so cleaning drops it.

:func:`read_survey_text` gives the raw lines, for the positional
(naive ``;`` split) reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelscope.schema import SURVEY_FIELDS, SURVEY_HEADER_NAMES

HEADER_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in SURVEY_HEADER_NAMES])


def read_survey_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """``file_name`` and the 16 survey fields of every data line of the CSV files at ``path``."""
    raw = (spark.read.schema(HEADER_SCHEMA)
           .option("header", True).option("enforceSchema", False)
           .option("sep", ";").option("quote", '"').option("escape", '"')
           .option("encoding", encoding).option("mode", "PERMISSIVE")
           .csv(path))
    return raw.select(F.col("_metadata.file_name").alias("file_name"),
                      *[F.col(f"`{h}`").alias(f) for h, f in zip(SURVEY_HEADER_NAMES, SURVEY_FIELDS)])


def read_survey_text(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line`` of every line of the files at ``path`` (line ends removed)."""
    return spark.read.text(path).select(F.col("_metadata.file_name").alias("file_name"),
                                        F.col("value").alias("line"))
