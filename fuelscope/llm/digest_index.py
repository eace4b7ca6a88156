"""Exact deduplication of texts against a persistent index of digests.

The index is a Parquet table bucketed and sorted by the SHA-256 digest of the
normalised text (all white space deleted). A batch of documents is reduced to
one row per digest, anti-joined with the index by a sort-merge join that does
not shuffle the index, and what is new is appended. Everything runs on
built-in functions.

Defined results: a null text counts as empty; all empty texts are equal; of
equal texts in a batch the one with the most code points stays, then the one
with the smallest id (null first); a text that the index already holds keeps
the id recorded there; rows repeated whole are both kept when their id is the
one that stays; other columns are ignored; an empty batch gives no rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelscope.llm.common import WHITE_SPACE, documents_table, filled_text, saved
from fuelscope.session import fresh_work_dir


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, n_chars``: digest of the normalised text, length of the original."""
    return docs.select("doc_id",
                       F.unhex(F.sha2(F.translate(filled_text(), WHITE_SPACE, ""), 256)).alias("digest"),
                       F.length(filled_text()).cast("long").alias("n_chars"))


class DigestIndex:
    """Digests of every text kept so far, stored below ``path``.

    Opening a folder that already holds an index goes on with it, also from a
    new session; the number of buckets must then be the same.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64) -> None:
        self.spark = spark
        self.table = f"digest_index_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS "
                  f"LOCATION '{path}'")
        self.buckets = buckets

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Append the new texts of ``docs``; return the verdict on each document.

        Returns ``doc_id, keep_id, group_size`` (documents of this batch with
        that text), ``kept`` and ``text_sha256`` in lower-case hex.
        """
        digests = saved(text_digests(docs), "digests")
        best = F.min(F.struct((-F.col("n_chars")).alias("order"), "doc_id"))
        groups = digests.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))
        fresh = groups.select("digest", F.col("best.doc_id").alias("keep_id"))
        fresh = fresh.hint("merge").join(self.rows(), "digest", "left_anti")
        fresh.repartition(self.buckets, "digest").write.insertInto(self.table)
        # One row per text, written so that the next join shuffles both of its
        # sides: Spark then splits a digest that a large part of the rows share.
        verdicts = saved(groups.select("digest", "group_size").hint("merge").join(self.rows(), "digest"),
                         "digest-verdicts")
        return digests.join(verdicts, "digest").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every document of ``base_dir``, added as one batch to a new index."""
    index = DigestIndex(spark, fresh_work_dir(spark, "digest-index"))
    return index.add(documents_table(spark, base_dir))


# One row per document: the copy that stays, copies, and the digest (DuckDB).
EXACT_DUPLICATES_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         sha256(translate(coalesce(text, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '')) AS h
  FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY h) AS group_size,
       doc_id IS NOT DISTINCT FROM first_value(doc_id) OVER w AS kept, h AS text_sha256
FROM d WINDOW w AS (PARTITION BY h ORDER BY n DESC, doc_id NULLS FIRST)
"""
