"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it wrote. All but the last return the
columns of ``documents``; the last returns where every piece of every document
goes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fuelscope.llm import line_crf, line_spread, near_duplicates, packing, secret_scan
from fuelscope.llm.chunks import default_tokenizer_dir
from fuelscope.llm.common import documents_table, saved


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the fixed rules or their line labels reject."""
    field = line_crf.train_line_field(docs, line_crf.labels_table(spark, sf_dir))
    return line_crf.keep_good_documents(docs, field)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many sources share out of the texts."""
    return line_spread.with_widespread_removed(docs).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts."""
    return secret_scan.mask_secrets(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and give every piece its place in a sequence."""
    return packing.pack_documents(docs, os.path.join(default_tokenizer_dir(), "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("secret scans", secret_scans),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = documents_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
