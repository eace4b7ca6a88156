"""Names and constants of the survey data model."""

from __future__ import annotations

# Header of a survey CSV file, in file order (the public survey's 16 columns).
SURVEY_HEADER_NAMES = [
    "Regiao - Sigla", "Estado - Sigla", "Municipio", "Revenda", "CNPJ da Revenda",
    "Nome da Rua", "Numero Rua", "Complemento", "Bairro", "Cep", "Produto",
    "Data da Coleta", "Valor de Venda", "Valor de Compra", "Unidade de Medida",
    "Bandeira",
]
SURVEY_HEADER = ";".join(SURVEY_HEADER_NAMES)

# Our column name for each header position above.
SURVEY_FIELDS = [
    "region", "state", "city", "station", "station_tax_id", "street",
    "street_number", "complement", "district", "postal_code", "product",
    "collected_on", "price_raw", "purchase_price_raw", "unit", "brand",
]

# A survey row as loaded: the load that delivered it, its file and the fields.
RECORD_COLUMNS = ["load_id", "file_name", *SURVEY_FIELDS]

# Columns of a clean observation (a current row with a valid sale price).
CLEAN_COLUMNS = [
    "file_name", "state", "city", "station", "district", "product", "brand",
    "collected_on", "price",
]

# Field positions read by the line-based job (0-based, split on ';').
LINE_POSITIONS = {"state": 1, "city": 2, "station": 3, "district": 8,
                  "product": 10, "price_raw": 12, "brand": 15}

PRICE_TYPE = "decimal(12,4)"

# Products the survey questions ask about, as the survey labels them.
ALL_PRODUCTS = ["GASOLINA", "ETANOL", "DIESEL", "DIESEL S10"]
TOP_STATION_PRODUCTS = ["GASOLINA", "ETANOL", "DIESEL"]
DIESEL_PRODUCTS = ["DIESEL", "DIESEL S10"]

# Label the reports give a missing brand.
UNBRANDED_LABEL = "SEM BANDEIRA"
