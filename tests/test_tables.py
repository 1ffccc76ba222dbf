"""Lake tables across runs: month reloads, refresh reruns, history, current state, JDBC export."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from regsnap import layouts as L
from regsnap.plans import context as ctx
from regsnap.sources import tables as io


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_write_months_replaces_only_given_months(spark):
    path = tempfile.mkdtemp(prefix="months-", dir="/tmp") + "/t"
    df = spark.createDataFrame([("2025-01-01", 1), ("2024-12-01", 2)], "m string, v int").select(
        F.col("m").cast("date").alias("data_origem_arquivo"), "v"
    )
    io.write_months(df, path)
    io.write_months(df.where("v = 1").withColumn("v", F.lit(10)), path)
    got = sorted((str(r.data_origem_arquivo), r.v) for r in spark.read.parquet(path).collect())
    assert got == [("2024-12-01", 2), ("2025-01-01", 10)]


def test_validation_routes_every_line_once(spark, sf_small):
    from regsnap.operators import silver as S
    from regsnap.plans import audit_jobs

    checked = audit_jobs.validate_company_rows(spark, sf_small)
    base = ctx.job_dir(spark, sf_small, "validate_companies")
    silver = io.read_lake_table(spark, f"{base}/{L.SILVER_COMPANIES_TABLE}", L.SILVER_COMPANIES_SCHEMA)
    quarantine = spark.read.parquet(f"{base}/quarantine")
    lines = ctx.company_lines(spark, sf_small)
    assert silver.count() + quarantine.count() == lines.count() == checked.count()
    assert quarantine.where(F.size("reasons") == 0).count() == 0
    accepted = checked.where("accepted").select("source_file", "line_no", "line")
    expected = S.parse_companies(
        lines.join(accepted, ["source_file", "line_no", "line"], "left_semi"), ctx.DEFAULT_AS_OF
    )
    assert rows_of(silver) == rows_of(expected)
