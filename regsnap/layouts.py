"""Dataset layouts: file tokens, output schemas and the constants of the registry.

The column names follow the published relational export of the registry
tables (Portuguese names, ``qualificao_responsavel`` spelled as in that
export).
"""

from __future__ import annotations

from pyspark.sql import types as T

# File-name tokens of each landed dataset.
COMPANIES_TOKEN = "EMPRECSV"
PARTNERS_TOKEN = "SOCIOCSV"
ESTABLISHMENTS_TOKEN = "ESTABELE"
ACTIVITY_TOKEN = "CNAECSV"
LEGAL_NATURE_TOKEN = "NATJUCSV"
QUALIFICATION_TOKEN = "QUALSCSV"

DATASET_TOKENS = [
    COMPANIES_TOKEN,
    PARTNERS_TOKEN,
    ESTABLISHMENTS_TOKEN,
    ACTIVITY_TOKEN,
    LEGAL_NATURE_TOKEN,
    QUALIFICATION_TOKEN,
]

# Lookup kinds by file token.
LOOKUP_KINDS = {ACTIVITY_TOKEN: "cnae", LEGAL_NATURE_TOKEN: "natureza", QUALIFICATION_TOKEN: "qualificacao"}

# Dataset labels used in reports.
COMPANIES = "empresas"
PARTNERS = "socios"
ESTABLISHMENTS = "estabelecimentos"

# The single masked document the registry gives every foreign partner.
FOREIGN_DOCUMENT = "***999999**"

# Positional all-text layouts of the raw files: field names in file order.
COMPANY_RAW_FIELDS = [
    "cnpj",
    "razao_social",
    "natureza_juridica",
    "qualificao_responsavel",
    "capital_social",
    "cod_porte",
    "localizacao",
]
PARTNER_RAW_FIELDS = [
    "cnpj",
    "tipo_socio",
    "nome_socio",
    "documento_socio",
    "codigo_qualificacao_socio",
    "data_entrada",
    "documento_co_responsavel",
    "nome_co_responsavel",
    "codigo_qualificacao_co_responsavel",
    "faixa_etaria",
]
ESTABLISHMENT_RAW_FIELDS = ["cnpj", "cnpj_ordem", "cnpj_dv", "matriz_filial", "nome_fantasia"]
CODE_RAW_FIELDS = ["code", "label"]

# Fields per raw line.
COMPANY_FIELDS = len(COMPANY_RAW_FIELDS)
PARTNER_FIELDS = len(PARTNER_RAW_FIELDS)
ESTABLISHMENT_FIELDS = len(ESTABLISHMENT_RAW_FIELDS)

# Published table names.
SILVER_COMPANIES_TABLE = "tbl_slv_empresas"
SILVER_PARTNERS_TABLE = "tbl_slv_socios"
GOLD_TABLE = "tbl_gld_socios_doc_alvo"

SILVER_COMPANIES_SCHEMA = T.StructType(
    [
        T.StructField("data_carga_dados", T.DateType()),
        T.StructField("data_origem_arquivo", T.DateType()),
        T.StructField("cnpj", T.LongType()),
        T.StructField("razao_social", T.StringType()),
        T.StructField("natureza_juridica", T.IntegerType()),
        T.StructField("qualificao_responsavel", T.IntegerType()),
        T.StructField("capital_social", T.DecimalType(15, 2)),
        T.StructField("cod_porte", T.IntegerType()),
    ]
)

SILVER_PARTNERS_SCHEMA = T.StructType(
    [
        T.StructField("data_carga_dados", T.DateType()),
        T.StructField("data_origem_arquivo", T.DateType()),
        T.StructField("cnpj", T.LongType()),
        T.StructField("tipo_socio", T.IntegerType()),
        T.StructField("nome_socio", T.StringType()),
        T.StructField("documento_socio", T.StringType()),
        T.StructField("codigo_qualificacao_socio", T.IntegerType()),
    ]
)

SILVER_ESTABLISHMENTS_SCHEMA = T.StructType(
    [
        T.StructField("data_origem_arquivo", T.DateType()),
        T.StructField("cnpj", T.LongType()),
        T.StructField("cnpj_ordem", T.StringType()),
        T.StructField("cnpj_dv", T.StringType()),
        T.StructField("matriz_filial", T.IntegerType()),
        T.StructField("nome_fantasia", T.StringType()),
    ]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("data_carga_dados", T.DateType()),
        T.StructField("data_origem_arquivo", T.DateType()),
        T.StructField("cnpj", T.LongType()),
        T.StructField("qtde_socios", T.IntegerType()),
        T.StructField("flag_socio_estrangeiro", T.BooleanType()),
        T.StructField("doc_alvo", T.BooleanType()),
    ]
)

# Declared relational types of the exported tables.
EXPORT_COLUMN_TYPES = {
    SILVER_COMPANIES_TABLE: {
        "data_carga_dados": "DATE",
        "data_origem_arquivo": "DATE",
        "cnpj": "BIGINT",
        "razao_social": "VARCHAR(255)",
        "natureza_juridica": "INT",
        "qualificao_responsavel": "INT",
        "capital_social": "DECIMAL(15,2)",
        "cod_porte": "INT",
    },
    SILVER_PARTNERS_TABLE: {
        "data_carga_dados": "DATE",
        "data_origem_arquivo": "DATE",
        "cnpj": "BIGINT",
        "tipo_socio": "INT",
        "nome_socio": "VARCHAR(255)",
        "documento_socio": "VARCHAR(255)",
        "codigo_qualificacao_socio": "INT",
    },
    GOLD_TABLE: {
        "data_carga_dados": "DATE",
        "data_origem_arquivo": "DATE",
        "cnpj": "BIGINT",
        "qtde_socios": "INT",
        "flag_socio_estrangeiro": "BOOLEAN",
        "doc_alvo": "BOOLEAN",
    },
}

# Responsible-person qualification codes that carry a label in company
# reports; any other code (or none) is reported with the default label.
QUALIFICATION_CODES_WITH_LABEL = [
    5, 10, 16, 17, 19, 24, 31, 32, 34, 39, 40, 41, 42, 43, 46, 49, 50, 51, 54, 59, 60, 61, 62, 65,
]
UNKNOWN_QUALIFICATION_LABEL = "Qualificação Indefinida"
