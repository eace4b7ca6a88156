"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelscope.session import fresh_work_dir

# The white space that separates words: blank, tab, line feed, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Texts are handed to numeric code in slices of about this many characters,
# which bounds a Python worker's memory. A longer text is a slice of its own.
SLICE_CHARS = 2_000_000


def filled_text(name: str = "text") -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def documents_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on the shared storage and read it back.

    The written table cuts the lineage: losing an executor afterwards never
    repeats the work before it.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterable[pa.RecordBatch], limit: int = SLICE_CHARS
                ) -> Iterator[tuple[list[list], list[str]]]:
    """Yield ``(other columns, texts)`` of up to ``limit`` characters at a time.

    The text is the last column of the batches.
    """
    for batch in batches:
        sizes = batch.column(batch.num_columns - 1)
        start = total = 0
        lengths = pa.compute.binary_length(sizes).to_pylist()
        for i, n in enumerate(lengths):
            if total and total + (n or 0) > limit:
                yield _columns(batch.slice(start, i - start))
                start, total = i, 0
            total += (n or 0) + 1
        if start < batch.num_rows:
            yield _columns(batch.slice(start))


def _columns(part: pa.RecordBatch) -> tuple[list[list], list[str]]:
    columns = [c.to_pylist() for c in part.columns]
    return columns[:-1], [t or "" for t in columns[-1]]
