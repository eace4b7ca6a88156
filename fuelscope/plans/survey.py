"""Current rows and clean observations: the input of every survey question.

``current_rows`` applies the loads (each file keeps the rows of its latest
load); ``clean_observations`` parses the sale price and keeps rows whose
price is valid. Both are lazy plans, so a question that reads four columns
makes Parquet read only those four plus the load keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelscope.functions.price import parse_price, parse_price_dot_only
from fuelscope.operators.current import keep_current
from fuelscope.schema import CLEAN_COLUMNS, RECORD_COLUMNS
from fuelscope.sources.tables import read_table


def current_rows(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Survey rows of each file's latest load, all 18 columns unchanged."""
    return keep_current(records.select(*RECORD_COLUMNS), manifest)


def with_price(current: DataFrame, dot_only: bool = False) -> DataFrame:
    """Current rows plus ``price`` (NULL where the raw price is invalid).

    Questions filter their keys on this frame *before* :func:`valid_price`:
    Spark evaluates merged filters in the order they were written, so the
    cheap key tests then spare most rows the price parse.
    """
    parse = parse_price_dot_only if dot_only else parse_price
    return current.withColumn("price", parse("price_raw"))


def valid_price(rows: DataFrame) -> DataFrame:
    """Rows whose price is valid."""
    return rows.filter(F.col("price").isNotNull())


def priced_rows(current: DataFrame, dot_only: bool = False) -> DataFrame:
    """Current rows with a valid price: all columns plus ``price``.

    ``dot_only`` switches to the dot-decimal parser.
    """
    return valid_price(with_price(current, dot_only))


def clean_observations(current: DataFrame, dot_only: bool = False) -> DataFrame:
    """Current rows with a valid price, as ``CLEAN_COLUMNS``."""
    return priced_rows(current, dot_only).select(*CLEAN_COLUMNS)


def load_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows from the ``survey_records`` and ``load_manifest`` tables."""
    return current_rows(read_table(spark, base_dir, "survey_records"),
                        read_table(spark, base_dir, "load_manifest"))


def load_clean(spark: SparkSession, base_dir: str, dot_only: bool = False) -> DataFrame:
    """Priced current rows from the tables in ``base_dir``.

    All survey columns are kept (questions that group by tax id need it);
    each plan reads only the columns it uses.
    """
    return priced_rows(load_current(spark, base_dir), dot_only=dot_only)


def load_priced(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows with a ``price`` column that is NULL where invalid (see :func:`with_price`)."""
    return with_price(load_current(spark, base_dir))


def reload_by_file_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current survey table: rows of each file's latest load."""
    return load_current(spark, base_dir)


def clean_observations_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows with a valid default-parsed price."""
    return clean_observations(load_current(spark, base_dir))


# Reference SQL (DuckDB dialect) over the tables registered as views under
# their names. The common table expressions below define the current rows
# and the clean observations; the question modules append their own SELECT.

# Unicode white space as an RE2 character class (see functions.text).
WHITE_SPACE_RE2 = (r"[\t\n\x{0B}\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                   r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def price_parse_sql(raw: str, dot_only: bool = False) -> str:
    """SQL expression parsing ``raw`` the way :mod:`fuelscope.functions.price` does."""
    cleaned = (f"translate({raw}, 'R$', '')" if dot_only
               else f"replace(replace({raw}, 'R$', ''), ',', '.')")
    stripped = (f"regexp_replace({cleaned}, '^{WHITE_SPACE_RE2}+|{WHITE_SPACE_RE2}+$', '', 'g')")
    return (f"(CASE WHEN regexp_full_match({stripped}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)') "
            f"AND abs(TRY_CAST({stripped} AS DOUBLE)) < 1e8 "
            f"THEN TRY_CAST({stripped} AS DECIMAL(12,4)) END)")


CURRENT_ROWS_CTE = """
latest_load AS (
  SELECT file_name, load_id FROM (
    SELECT file_name, load_id,
           row_number() OVER (PARTITION BY file_name ORDER BY loaded_at DESC, load_id DESC) AS rn
    FROM load_manifest) WHERE rn = 1),
current_rows AS (
  SELECT r.* FROM survey_records r
  WHERE EXISTS (SELECT 1 FROM latest_load l WHERE l.load_id = r.load_id AND l.file_name = r.file_name))
"""

CLEAN_ROWS_CTE = CURRENT_ROWS_CTE + f""",
priced AS (
  SELECT * FROM (SELECT *, {price_parse_sql('price_raw')} AS price FROM current_rows)
  WHERE price IS NOT NULL),
clean AS (
  SELECT file_name, state, city, station, district, product, brand, collected_on, price FROM priced)
"""

RELOAD_BY_FILE_SQL = f"WITH {CURRENT_ROWS_CTE} SELECT * FROM current_rows"
CLEAN_OBSERVATIONS_SQL = f"WITH {CLEAN_ROWS_CTE} SELECT * FROM clean"
