"""Allow and block rules for URLs, matched by hash prefix.

Each URL is expanded into expressions ``host suffix + path prefix`` and each
rule into its own. Both sides are equi-joined on the first 32 bits of their
SHA-256 digests; then the full digests must agree and the path must begin with
the rule's path. The longest rule wins, a block before an allow of the same
length. Everything runs on built-in functions.

Defined results: a null URL or one without ``://`` has an empty host and path,
which no rule fits; URLs that no rule fits get ``default``; repeated pages get
the same verdict each; other columns are ignored; no rules or no pages are fine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelscope.llm.common import LOWER, UPPER

# Rules applied to crawled pages: (host, path, verdict).
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
RULE_SCHEMA = "host string, path string, verdict string"


def url_parts(url: Column) -> tuple[Column, Column]:
    """``(host, path)``: the host in lower case (A-Z only), the path up to ``?`` or ``#``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def _hashed(df: DataFrame) -> DataFrame:
    """Add the digest of ``expression`` and its first 32 bits."""
    digest = F.sha2("expression", 256)
    return df.withColumn("digest", digest).withColumn("prefix", F.substring("digest", 1, 8))


def _rule_expressions(rules: DataFrame) -> DataFrame:
    """Rules keyed by their host and their path up to its last slash."""
    folder = F.regexp_extract("path", r"^.*/", 0)
    return _hashed(rules.select(
        F.concat("host", folder).alias("expression"), F.col("path").alias("rule_path"),
        F.concat("host", "path").alias("rule"), "verdict",
        F.size(F.split("host", r"\.")).alias("labels"),
        F.size(F.split(folder, "/", -1)).alias("folders")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url``)."""
    keyed = _rule_expressions(rules)
    # Longer expressions than the longest rule's cannot match: two numbers
    # keep the expansion of very deep URLs in proportion.
    labels, folders = keyed.agg(F.coalesce(F.max("labels"), F.lit(0)), F.coalesce(F.max("folders"), F.lit(0))).first()
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    places = pages.where("host <> ''").select("host", "path").distinct()
    suffixes = F.expr(
        f"transform(sequence(1, least({max(labels, 1)}, size(split(host, '[.]', -1)))), "
        "n -> substring_index(host, '.', -n))")
    prefixes = F.expr(
        f"transform(filter(sequence(1, {max(folders, 1)}), n -> n < size(split(path, '/', -1))), "
        "n -> concat(substring_index(path, '/', n), '/'))")
    expanded = _hashed(
        places.select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
        .select("host", "path", "suffix", F.explode("prefixes").alias("folder"))
        .select("host", "path", F.concat("suffix", "folder").alias("expression")))
    hits = (expanded.join(keyed.withColumnRenamed("digest", "rule_digest").drop("expression"), "prefix")
            .where("digest = rule_digest AND startswith(path, rule_path)"))
    # Longest rule first; 'block' sorts after 'allow' and so wins a tie.
    best = hits.groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule").alias("length"), "verdict", "rule")).alias("best"))
    return (pages.join(best, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def page_url_verdicts_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every page of ``base_dir`` by ``PAGE_RULES``."""
    pages = spark.read.parquet(f"{base_dir.rstrip('/')}/pages.parquet")
    return judge_urls(pages, spark.createDataFrame(PAGE_RULES, RULE_SCHEMA))
