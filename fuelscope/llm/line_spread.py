"""Removing lines that many sites share.

A line's spread is the number of distinct sites it appears on. HyperLogLog
sketches of the sites, one per line hash, are merged by aggregation. Where a
sketch's estimate lies so near the threshold that its error could matter, the
distinct sites are counted exactly. A long line hardly ever meets another by
chance, so a few sites are enough for it; short ones, such as headings and single
words, need more. Lines that reach their threshold are removed
everywhere but at their first place (smallest document id, then line number),
so no content disappears from the corpus. Everything runs on built-in functions.

Defined results: lines are compared without surrounding white space; lines of
white space alone always stay; a null site counts as a site of its own; null and
empty texts stay as they are; a document may end up empty but is never dropped;
repeated rows are treated alike; other columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelscope.llm.common import WHITE_SPACE, documents_table, saved

MIN_SITES = 10
# For long lines: five words or more, or eight characters in a row of a script
# that puts no blanks between words.
LONG_MIN_SITES = 3
LONG_LINE = r"^\S++(?:\s++\S++){4}|[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]{8}"
SKETCH_BITS = 12
# Six standard errors of a sketch with 2^12 registers.
MARGIN = 6 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _line_hash(line: Column) -> Column:
    """128 bits, as two 64-bit hashes with different seeds, and whether the line is long."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(bare != "", F.struct(F.xxhash64(bare).alias("a"), F.xxhash64(F.lit(1), bare).alias("b"),
                                         bare.rlike(LONG_LINE).alias("long")))


def _lines(docs: DataFrame, site: str) -> DataFrame:
    """``h, site, place`` of every line that has a word; ``place`` is (doc_id, text hash, number)."""
    numbered = docs.select(
        F.coalesce(F.col(site).cast("string"), F.lit("\0")).alias("site"), "doc_id", F.xxhash64("text").alias("text_hash"),
        F.posexplode(F.split("text", "\n", -1)).alias("number", "line"))
    return numbered.select(_line_hash(F.col("line")).alias("h"), "site",
                           F.struct("doc_id", "text_hash", "number").alias("place")).where("h IS NOT NULL")


def widespread_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES,
                     long_min_sites: int = LONG_MIN_SITES) -> DataFrame:
    """``h, first_place`` of every line found on at least ``min_sites`` sites.

    For long lines ``long_min_sites`` are enough.
    """
    lines = _lines(docs, site)
    needed = F.when(F.col("h.long"), min(min_sites, long_min_sites)).otherwise(min_sites)
    merged = lines.groupBy("h").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"), F.min("place").alias("first_place"))
    candidates = saved(merged.where(F.col("sites") >= needed * (1 - MARGIN) - 1), "line-spread")
    sure = F.col("sites") > needed * (1 + MARGIN) + 1
    exact = (lines.join(candidates.where(~sure).select("h"), "h", "left_semi")
             .groupBy("h").agg(F.countDistinct("site").alias("exact")).where(F.col("exact") >= needed))
    return candidates.where(sure).drop("sites").unionByName(
        candidates.where(~sure).drop("sites").join(exact.select("h"), "h", "left_semi"))


def with_widespread_removed(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES,
                            long_min_sites: int = LONG_MIN_SITES) -> DataFrame:
    """``docs`` with widespread lines taken out of ``text``, and ``removed_lines``.

    ``n_chars``, where present, follows the new text.
    """
    spread = saved(widespread_lines(docs, site, min_sites, long_min_sites), "widespread-lines")
    hits = (_lines(docs, site).join(spread, "h").where("place <> first_place")
            .groupBy(F.col("place.doc_id").alias("hit_id"), F.col("place.text_hash").alias("hit_text"))
            .agg(F.collect_set("place.number").alias("hit_lines")))
    keyed = docs.withColumn("hit_text", F.xxhash64("text"))
    joined = keyed.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (keyed["hit_text"] == hits["hit_text"]), "left")
    # The one-element array gives the lines a name, so a text is split once.
    kept = F.expr(r"""
        transform(array(split(text, '\n', -1)), lines -> array_join(transform(
            array_except(sequence(0, size(lines) - 1), hit_lines), n -> lines[n]), '\n'))[0]""")
    text = F.when(F.col("hit_lines").isNotNull(), kept).otherwise(F.col("text"))
    cleaned = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        length = F.when(F.col("hit_lines").isNotNull(), F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    removed = F.when(F.col("hit_lines").isNotNull(), F.size("hit_lines")).otherwise(0)
    return cleaned.select(*[F.col(f"`{c}`") for c in docs.columns if c != "removed_lines"],
                          removed.cast("long").alias("removed_lines"))


def line_spread_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document of ``base_dir`` without the lines that many sources share."""
    return with_widespread_removed(documents_table(spark, base_dir))
