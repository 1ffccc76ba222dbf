"""Partner reports and the refresh from landed files, on small made-up lines."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from regsnap.operators import partner_reports as R
from regsnap.plans import refresh_jobs

MONTH = dt.date(2025, 1, 1)
AS_OF = "2025-02-03"


def lines(spark, files: dict[str, list[str]]):
    rows = [(name, n, dt.datetime(2025, 1, 9), line) for name, own in files.items() for n, line in enumerate(own, 1)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, landed_at timestamp, line string")


def partner(key, name, document="***1**", code="49", co=("", "", ""), band="4"):
    return ";".join(f'"{x}"' for x in (key, "2", name, document, code, "20200101", *co, band))


def company(key):
    return ";".join(f'"{x}"' for x in (key, "NAME", "2062", "49", "10,00", "01", ""))


PARTNERS = {
    "land/K0000.D1.SOCIOCSV_2025-01.csv": [
        partner("00000001", "ANA", co=("***2**", " EVA", "05")),
        partner("00000001", "ANA", co=("***2**", "EVA", "05")),
        partner("00000002", "RUI", band="x", co=("***2**", "  ", "05")),
        '"00000003"',
    ],
    "land/K0001.D1.SOCIOCSV_2025-01.csv": [partner("00000001", "LIA", band="9"), partner("00000004", "IVO")],
}
COMPANIES = {
    "land/K0000.D1.EMPRECSV_2025-01.csv": [company("00000001"), company("00000002")],
    "land/K0002.D1.EMPRECSV_2025-01.csv": [company("00000004"), company("00000004")],
}


def test_age_bands_cover_every_row(spark):
    rows = {(r.faixa_etaria, r.partner_rows, r.partners) for r in R.partner_age_bands(lines(spark, PARTNERS), AS_OF).collect()}
    assert rows == {(4, 3, 2), (None, 2, 2), (9, 1, 1)}


def test_co_responsible_needs_a_name(spark):
    codes = spark.createDataFrame([("qualificacao", 5, "Administrador")], "kind string, code int, label string")
    (row,) = R.co_responsible_report(lines(spark, PARTNERS), codes, AS_OF).collect()
    assert tuple(row) == (MONTH, 5, "Administrador", 2, 1, 1)


def test_partners_in_another_shard_than_their_company(spark):
    rows = R.cross_shard_partners(lines(spark, COMPANIES), lines(spark, PARTNERS), AS_OF).collect()
    assert {tuple(r[:3]) + (tuple(r.company_shards), r.partner_rows) for r in rows} == {
        (MONTH, 1, 1, (0,), 1),
        (MONTH, 4, 1, (2,), 1),
    }


def test_refresh_from_files_twice_gives_the_same_tables(spark):
    root = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    os.makedirs(f"{root}/landing")
    for name, own in {**COMPANIES, **PARTNERS}.items():
        with open(f"{root}/landing/{os.path.basename(name)}", "w", encoding="utf-8") as out:
            out.writelines(line + "\n" for line in own)
    database = "refresh_" + os.path.basename(root).rsplit("-", 1)[-1].lower()
    runs = [
        sorted(map(tuple, refresh_jobs.refresh_from_files(spark, f"{root}/landing", f"{root}/shared", AS_OF, database).collect()))
        for _ in range(2)
    ]
    load = dt.date(2025, 2, 3)
    assert runs[0] == runs[1] == [
        ("tbl_gld_socios_doc_alvo", MONTH, load, 3, 3),
        ("tbl_slv_empresas", MONTH, load, 4, 3),
        ("tbl_slv_socios", MONTH, load, 6, 4),
    ]
