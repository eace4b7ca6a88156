"""Small survey tables built inside tests."""

from __future__ import annotations

import datetime as dt

from fuelscope.schema import RECORD_COLUMNS, SURVEY_FIELDS

RECORD_DDL = ", ".join(f"{c} {'bigint' if c == 'load_id' else 'string'}" for c in RECORD_COLUMNS)
MANIFEST_DDL = "load_id bigint, file_name string, loaded_at timestamp"

# The golden rows, made up for the tests: (state, city, station, district, product,
# price_raw, brand). Station names, tax ids and prices are invented.
GOLDEN = [
    ("SP", "SANTOS", "POSTO A", "CENTRO", "GASOLINA", "4,00", "ALFA"),
    ("SP", "SANTOS", "POSTO B", "CENTRO", "GASOLINA", "R$ 5,00", "BETA"),
    ("SP", "CAMPINAS", "POSTO C", "NORTE", "GASOLINA", "6.00", "ALFA"),
    ("SP", "CAMPINAS", "POSTO D", "NORTE", "GASOLINA", "9,00", None),
    ("SP", "SANTOS", "POSTO A", "CENTRO", "ETANOL", "3,501", "ALFA"),
    ("SP", "SANTOS", "POSTO B", "CENTRO", "ETANOL", "3,504", "BETA"),
    ("SP", "SANTOS", "POSTO A", "CENTRO", "DIESEL", "5,00", "ALFA"),
    ("SP", "CAMPINAS", "POSTO A", "NORTE", "DIESEL", "6,00", "ALFA"),
    ("SP", "CAMPINAS", "POSTO C", "NORTE", "DIESEL", "5,50", "ALFA"),
    ("SP", "CAMPINAS", "POSTO C", "NORTE", "DIESEL", "n/d", "ALFA"),
    ("SP", "SANTOS", "POSTO B", "CENTRO", "DIESEL", None, "BETA"),
    ("SP", "SANTOS", "POSTO B", "CENTRO", "DIESEL", "1.234,56", "BETA"),
    ("PE", "RECIFE", "POSTO E", "PINA", "DIESEL", "6,20", "ALFA"),
    ("PE", "RECIFE", "POSTO F", None, "DIESEL", "6,40", "BETA"),
    ("PE", "RECIFE", "POSTO G", "TORRE", "DIESEL", "6,00", "BETA"),
    ("PE", "RECIFE", "POSTO H", "DERBY", "DIESEL", "5,80", "BETA"),
    ("PE", "RECIFE", "POSTO E", "PINA", "DIESEL S10", "6,50", "ALFA"),
]


def record(load_id=1, file_name="a.csv", **fields) -> tuple:
    """One survey row; unnamed fields are NULL."""
    return (load_id, file_name, *[fields.get(f) for f in SURVEY_FIELDS])


def golden_records(spark, load_id=1, file_name="golden.csv"):
    rows = [record(load_id, file_name, state=s, city=c, station=st, district=d, product=p,
                   price_raw=pr, brand=b, station_tax_id=f"{st}-{c}")
            for s, c, st, d, p, pr, b in GOLDEN]
    return spark.createDataFrame(rows, RECORD_DDL)


def manifest(spark, entries):
    """Manifest from (load_id, file_name, 'YYYY-MM-DD HH:MM:SS') tuples."""
    rows = [(i, f, dt.datetime.fromisoformat(t)) for i, f, t in entries]
    return spark.createDataFrame(rows, MANIFEST_DDL)


def sorted_rows(df, *cols):
    return [tuple(r) for r in df.orderBy(*cols).collect()] if cols else sorted(
        (tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))
