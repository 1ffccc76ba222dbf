"""The stored name index finds what reading every name finds, and follows new files."""

from __future__ import annotations

import datetime as dt
import tempfile

from regsnap.plans import search_jobs
from regsnap.sources import tables as io

LINES = "source_file string, line_no bigint, landed_at timestamp, line string"


def made_up_lines(spark, dataset, month, lines):
    landed = dt.datetime.fromisoformat(f"{month}-09")
    return spark.createDataFrame([(f"l/X.{dataset}_{month}.csv", i, landed, x) for i, x in enumerate(lines)], LINES)


def found(spark, folder, *texts):
    rows = search_jobs.search_names(spark, folder, texts).collect()
    return {(r.search_text, r.field, r.cnpj, r.name, str(r.last_month)) for r in rows}


def test_search_follows_landed_files(spark):
    folder = tempfile.mkdtemp(prefix="names-", dir="/tmp")
    none = spark.createDataFrame([], LINES)
    companies = made_up_lines(spark, "EMPRECSV", "2024-11", ['"00000001";"AÇÚCAR & CIA"', '"00000002";"ABCXBCD"', '"";"AÇÚCAR"', '"00000003";""'])
    partners = made_up_lines(spark, "SOCIOCSV", "2024-11", ['"00000001";"2";"Ana Sá"', '"00000001";"2";"..."'])
    search_jobs.update_name_index(spark, folder, companies, none, partners)
    assert found(spark, folder, "acucar c", "ACUCAR") == {
        (t, "razao_social", 1, "AÇÚCAR & CIA", "2024-11-01") for t in ("acucar c", "ACUCAR")
    }
    # All pieces of "ABCD" are in "ABCXBCD", but not in a row.
    assert found(spark, folder, "ABCD", "", "?!", "zzz") == set()
    assert {r[1:4] for r in found(spark, folder, "á")} == {
        ("razao_social", 1, "AÇÚCAR & CIA"), ("razao_social", 2, "ABCXBCD"), ("nome_socio", 1, "Ana Sá")
    }
    assert {r[3] for r in found(spark, folder, "sa")} == {"Ana Sá"}
    # The next month repeats a name and brings a new one; a rerun adds nothing.
    later = companies.unionByName(made_up_lines(spark, "EMPRECSV", "2024-12", ['"00000001";"AÇÚCAR & CIA"', '"00000004";"Açucareira"']))
    shops = made_up_lines(spark, "ESTABELE", "2024-12", ['"00000004";"0001";"00";"1";"Doce Açúcar"'])
    for _ in range(2):
        search_jobs.update_name_index(spark, folder, later, shops, partners)
    assert {r[1:] for r in found(spark, folder, "ACUCAR")} == {
        ("razao_social", 1, "AÇÚCAR & CIA", "2024-12-01"),
        ("razao_social", 4, "Açucareira", "2024-12-01"),
        ("nome_fantasia", 4, "Doce Açúcar", "2024-12-01"),
    }
    assert io.complete_versions(spark, f"{folder}/landings") == [0, 1]
