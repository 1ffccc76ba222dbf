"""Gold kept up to date run by run against full builds, and the months that each run counts again."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from regsnap.plans import upkeep_jobs as J
from regsnap.sources import tables as io
from tests.frames import spark_rows

VALUES = ["cnpj", "qtde_socios", "flag_socio_estrangeiro", "doc_alvo"]


def test_only_touched_months_are_counted_again(spark):
    """Made-up lines: a late file for an old month touches that month alone."""
    folder = tempfile.mkdtemp(prefix="touched-", dir="/tmp")
    schema = "source_file string, line_no bigint, landed_at timestamp, line string"

    def landed(token: str, line: str, *files: tuple[str, str]):
        rows = [(f"K.{token}_{month}.csv", 1, day, line) for month, day in files]
        return spark.createDataFrame(rows, "source_file string, line_no bigint, landed_at string, line string").select(
            "source_file", "line_no", F.col("landed_at").cast("timestamp").alias("landed_at"), "line"
        )

    companies = landed("EMPRECSV", '"00000001";"A";"1";"1";"1,00";"03";""', ("2024-11", "2024-11-15"), ("2024-12", "2024-12-15"))
    partners = landed(
        "SOCIOCSV", '"00000001";"2";"ANA";"***1**";"49"', ("2024-11", "2024-11-15"), ("2024-12", "2024-12-15"), ("2024-10", "2025-01-09")
    )
    assert companies.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
    counted = [J.update_gold(spark, companies, partners, folder, d) for d in ("2024-11-30", "2024-12-31", "2025-01-31", "2025-05-31")]
    assert [[f"{m:%Y-%m}" for m in months] for months in counted] == [["2024-11"], ["2024-12"], ["2024-10"], []]
    changes = io.read_lake_table(spark, f"{folder}/changes", J.CHANGES_SCHEMA).orderBy("run_date").collect()
    assert [(str(r.run_date), r.change, r.qtde_socios) for r in changes] == [("2024-11-30", "insert", 1), ("2025-05-31", "delete", None)]


COMPANY, PARTNER = '"00000001";"A";"1";"1";"1,00";"03";""', '"00000001";"2";"ANA";"***1**";"49"'


def made_up_lines(spark, token: str, line: str, *rows: tuple[str | None, str | None]):
    """Made-up lines of company 1, one for each file month and landing time (UTC)."""
    found = [(f"K.{token}_{month}.csv" if month else f"K.{token}.csv", 1, landed, line) for month, landed in rows]
    return spark.createDataFrame(found, "source_file string, line_no bigint, landed_at string, line string").withColumn(
        "landed_at", F.to_timestamp(F.concat("landed_at", F.lit("+00:00")))
    )


def test_readers_skip_lines_that_landed_outside_the_days(spark):
    folder = tempfile.mkdtemp(prefix="landed-", dir="/tmp")
    times = ["2024-11-30 23:59:59.999999", "2024-12-01 00:00:00", "2024-12-31 23:59:59.999999", "2025-01-01 00:00:00", None]
    made_up_lines(spark, "EMPRECSV", COMPANY, *(("2024-12", t) for t in times)).write.parquet(f"{folder}/lines")
    found = J._landed(spark.read.parquet(f"{folder}/lines"), dt.date(2024, 12, 1), "2024-12-31")
    assert sorted(str(r[0]) for r in found.select(F.date_format("landed_at", "yyyy-MM-dd HH:mm")).collect()) == [
        "2024-12-01 00:00",
        "2024-12-31 23:59",
    ]
    pushed = found._jdf.queryExecution().toString().split("PushedFilters: ")[1]
    assert "GreaterThanOrEqual(landed_at,2024-12-01" in pushed and "LessThan(landed_at,20" in pushed


def test_odd_lines_and_shared_landing_days(spark):
    """Repeated lines, files without a month, lines without a landing time or text, and a late file."""
    companies = made_up_lines(
        spark, "EMPRECSV", COMPANY, ("2024-11", "2024-11-30 23:59:59"), ("2024-12", "2024-12-15 08:00:00"), (None, "2024-12-15 08:00:00")
    )
    companies = companies.union(companies).union(companies.withColumn("line", F.lit(None).cast("string")))
    partners = made_up_lines(
        spark,
        "SOCIOCSV",
        PARTNER,
        *(("2024-11", "2024-11-30 23:59:59"), ("2024-11", "2024-12-01 00:00:00"), (None, "2024-11-02 00:00:00")),
        *(("2024-12", "2024-12-15 08:00:00"), ("2024-12", "2025-01-02 00:00:00"), ("2024-10", None)),
    )
    results = []
    for days in (None, J.landing_days(companies, partners)):
        folder = tempfile.mkdtemp(prefix="odd-days-", dir="/tmp")
        counted = [J.update_gold(spark, companies, partners, folder, d, days) for d in ("2024-11-30", "2024-12-31", "2025-01-31")]
        assert [[f"{m:%Y-%m}" for m in months] for months in counted] == [["2024-11"], ["2024-11", "2024-12"], ["2024-12"]]
        results.append(spark_rows(io.read_lake_table(spark, f"{folder}/changes", J.CHANGES_SCHEMA)))
    assert results[0] == results[1]
    assert [(r[0], r[2], r[3]) for r in results[0].elements()] == [("2024-11-30", "insert", 1)]
