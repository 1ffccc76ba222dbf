"""Reading landed text files directly: the CSV-reader path and the line path type rows alike."""

from __future__ import annotations

import os
import tempfile

from regsnap import layouts as L
from regsnap.operators import silver as S
from regsnap.sources import tables as io
from tests.test_parsing import COMPANY_ROWS


def write_landing(rows) -> str:
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    files: dict[str, list[str]] = {}
    for f, _, line in rows:
        files.setdefault(os.path.basename(f), []).append(line)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("".join(x + "\n" for x in lines))
    return folder


def typed_rows(df):
    return sorted(
        (tuple(r) for r in df.drop("data_carga_dados").collect()), key=lambda row: tuple((v is None, str(v)) for v in row)
    )


def test_landed_text_keeps_file_name_and_month(spark):
    folder = write_landing(COMPANY_ROWS)
    lines = io.read_landed_text(spark, folder, L.COMPANIES_TOKEN)
    names = {os.path.basename(r.source_file) for r in lines.select("source_file").distinct().collect()}
    assert names == {"K1.EMPRECSV_2025-01.csv", "K2.EMPRECSV.csv"}
    months = {r[0] for r in S.parse_companies(lines, "2025-01-31").select("data_origem_arquivo").distinct().collect()}
    assert len(months) == 2 and None in months
