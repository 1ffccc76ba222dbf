"""Parsing raw registry lines into silver rows: quoting, keys, amounts, months, names."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from regsnap.functions import fields as fx
from regsnap.operators import silver as S

# Made-up company lines with the kinds of damage the registry files carry.
COMPANY_ROWS = [
    ("landing/K1.EMPRECSV_2025-01.csv", 1, '"00000001";"  ALFA LTDA ";"2062";"49";"1000,50";"03";""'),
    ("landing/K1.EMPRECSV_2025-01.csv", 2, '"00000002";"BETA\\";"2135";"50";"0,00";"01";""'),
    ("landing/K1.EMPRECSV_2025-01.csv", 3, '"00000003";"GAMA ""G"" SA";"2054";"10";"100000000,00";"05";""'),
    ("landing/K1.EMPRECSV_2025-01.csv", 4, '"00000004";"JOÃO;FILHOS";"1244";"99";"9,00";"";"SAO PAULO - SP"'),
    ("landing/K1.EMPRECSV_2025-01.csv", 5, '"";"SEM CHAVE";"2062";"49";"1,00";"01";""'),
    ("landing/K1.EMPRECSV_2025-01.csv", 6, '"00000006";"CURTA"'),
    ("landing/K1.EMPRECSV_2025-01.csv", 7, '"00000007";"PONTO";"2062";"49";"12.5";"01";""'),
    ("landing/K1.EMPRECSV_2025-01.csv", 8, '"00000008";"\tTAB";"2062";"49";"1.234,56";"01";"";"EXTRA"'),
    ("landing/K1.EMPRECSV_2025-01.csv", 9, '"0000X009";"   ";"20a2";"49";"99999999999999,99";"01";""'),
    ("landing/K2.EMPRECSV.csv", 1, '"00000010";"SEM MES";"2062";"49";"1,5";"01";""'),
]


def lines_df(spark, rows):
    return spark.createDataFrame(
        [(f, n, dt.datetime(2025, 1, 20), line) for f, n, line in rows],
        "source_file string, line_no bigint, landed_at timestamp, line string",
    )


def test_split_respects_quotes_and_doubled_quotes(spark):
    df = spark.createDataFrame(
        [('"a";"b;c";"d""e"',), ('"x";;"y";',), ("",), ('"BETA\\";"2"',)], "line string"
    )
    got = [r[0] for r in df.select(fx.all_fields("line")).collect()]
    assert got == [["a", "b;c", 'd"e'], ["x", "", "y", ""], [""], ["BETA\\", "2"]]


def test_company_rows(spark):
    out = S.parse_companies(lines_df(spark, COMPANY_ROWS), "2025-01-31").collect()
    assert len(out) == len(COMPANY_ROWS)
    by_key = {r.cnpj: r for r in out if r.cnpj is not None}
    jan = dt.date(2025, 1, 1)
    assert by_key[1].razao_social == "ALFA LTDA " and by_key[1].capital_social == decimal.Decimal("1000.50")
    assert by_key[1].cod_porte == 3 and by_key[1].data_origem_arquivo == jan
    assert by_key[1].data_carga_dados == dt.date(2025, 1, 31)
    assert by_key[2].razao_social == "BETA\\" and by_key[2].natureza_juridica == 2135
    assert by_key[3].razao_social == 'GAMA "G" SA' and by_key[3].capital_social == decimal.Decimal("100000000.00")
    assert by_key[4].razao_social == "JOÃO;FILHOS" and by_key[4].cod_porte is None
    assert by_key[6].razao_social == "CURTA" and by_key[6].natureza_juridica is None and by_key[6].cod_porte is None
    assert by_key[7].capital_social is None  # ambiguous decimal dot
    assert by_key[8].razao_social == "TAB" and by_key[8].capital_social == decimal.Decimal("1234.56")
    assert by_key[10].data_origem_arquivo is None  # no month in the file name
    no_key = [r for r in out if r.cnpj is None]
    # Empty key and a key with a letter both give NULL; a blank name is NULL; overflow is NULL.
    assert len(no_key) == 2
    bad = [r for r in no_key if r.natureza_juridica is None][0]
    assert bad.razao_social is None and bad.capital_social is None


def test_partner_rows_keep_document_as_read(spark):
    rows = [
        ("landing/S.SOCIOCSV_2024-10.csv", 1, '"00000001";"2";"  ANA ";"***111111** ";"22";"20200101";"";"";"00";"1"'),
        ("landing/S.SOCIOCSV_2024-10.csv", 2, '"00000001";"3";"";"***999999**";"37"'),
        ("landing/S.SOCIOCSV_2024-10.csv", 3, '"00000001";"0"'),
    ]
    out = S.parse_partners(lines_df(spark, rows), "2025-01-31").orderBy("codigo_qualificacao_socio").collect()
    assert [r.nome_socio for r in out] == [None, "ANA ", None]
    assert [r.documento_socio for r in out] == [None, "***111111** ", "***999999**"]
    assert {r.data_origem_arquivo for r in out} == {dt.date(2024, 10, 1)}
    assert sorted(r.tipo_socio for r in out) == [0, 2, 3]


def test_amount_forms(spark):
    cases = {
        "1000,50": "1000.50",
        "0,00": "0.00",
        "1.234,56": "1234.56",
        "1.234.567": "1234567.00",
        "12,5": "12.50",
        "12.5": None,
        "1234.567": None,
        "N/D": None,
        "1,234": None,
        "9999999999999,99": "9999999999999.99",
        "99999999999999,99": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: (None if r.v is None else format(r.v, "f")) for r in df.select("t", fx.parse_amount(F.col("t")).alias("v")).collect()}
    assert got == cases


def test_month_tokens(spark):
    df = spark.createDataFrame(
        [("a/b/E0.D1.EMPRECSV_2024-07.csv",), ("E0.D1.EMPRECSV.csv",), ("x_2024-13.csv",), ("x_2024-1.csv",), ("x_2025-01",)],
        "p string",
    )
    got = [r.m for r in df.select(fx.file_month("p").alias("m")).collect()]
    assert got == [dt.date(2024, 7, 1), None, None, None, dt.date(2025, 1, 1)]


def test_filters_on_parsed_columns_split_each_line_once(spark):
    lines = lines_df(spark, COMPANY_ROWS)
    df = S.parse_companies(lines, "2025-01-31").where(F.col("cnpj").isNotNull())
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 1


def test_many_doubled_quotes_and_an_unclosed_quote(spark):
    lines = [('"1";"' + '""' * 200_000 + '";"x"',), ('"1";"open;2;3',), ("",), (None,)]
    rows = spark.createDataFrame(lines, "line string").select(fx.split_line("line").alias("f")).collect()
    assert [len(rows[0].f), len(rows[0].f[1])] == [3, 400_002]
    assert rows[1].f == ['"1"', '"open;2;3'] and rows[2].f == [""] and rows[3].f is None
