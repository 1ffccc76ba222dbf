"""Incremental loads: a stream stopped and restarted ends with exactly the batch result."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from regsnap.operators import ingest as I
from regsnap.operators import silver as S
from regsnap.streaming import loads as SL

AS_OF = "2025-01-31"


def made_up_partner_files(spark):
    t = dt.datetime
    # Made-up partner lines of three landed files; the October file lands last.
    rows = [
        ("l/S.SOCIOCSV_2024-11.csv", 1, t(2024, 11, 9), '"00000001";"2";"ANA";"***111111**";"22"'),
        ("l/S.SOCIOCSV_2024-11.csv", 2, t(2024, 11, 9), '"00000001";"2";"BIA";"***111111**";"22"'),
        ("l/S.SOCIOCSV_2024-11.csv", 2, t(2024, 11, 9), '"00000001";"2";"BIA";"***111111**";"22"'),
        ("l/S.SOCIOCSV_2024-12.csv", 1, t(2024, 12, 9), '"00000001";"2";"ANA";"***111111**";"22"'),
        ("l/S.SOCIOCSV_2024-12.csv", 2, t(2024, 12, 9), '"00000002";"3";"";"***999999**";"37"'),
        ("l/S.SOCIOCSV_2024-12.csv", 3, t(2024, 12, 9), '"";"2";"SEM";"***000001**";"22"'),
        ("l/S.SOCIOCSV_2024-10.csv", 1, t(2025, 1, 20), '"00000001";"2";"ANA";"***111111**";"22"'),
    ]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, landed_at timestamp, line string")


def land(df, files, folder):
    for f in files:
        df.where(F.col("source_file") == f).coalesce(1).write.mode("append").parquet(folder)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_silver_stream_resumes_without_loss_or_repeats(spark):
    lines = made_up_partner_files(spark)
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    source, table, checkpoint = f"{run}/source", f"{run}/table", f"{run}/checkpoint"
    files = ["l/S.SOCIOCSV_2024-11.csv", "l/S.SOCIOCSV_2024-12.csv", "l/S.SOCIOCSV_2024-10.csv"]
    land(lines, files[:1], source)
    SL.stream_silver(spark, SL.stream_lines(spark, source), "partners", table, checkpoint, AS_OF)
    first = SL.read_silver(spark, table, "partners").count()
    assert first == 3
    # Restart twice: once with new files, once with nothing new.
    land(lines, files[1:], source)
    SL.stream_silver(spark, SL.stream_lines(spark, source), "partners", table, checkpoint, AS_OF)
    SL.stream_silver(spark, SL.stream_lines(spark, source), "partners", table, checkpoint, AS_OF)
    got = rows_of(SL.read_silver(spark, table, "partners"))
    assert got == rows_of(S.parse_partners(lines, AS_OF))
    assert dt.date(2024, 10, 1) in {r[1] for r in got}


def test_fetch_status_stream_matches_batch(spark):
    t = dt.datetime
    base = "https://site/snapshots"
    rows = [
        (1, t(2025, 1, 10), f"{base}/2025-01/Empresas0.zip", 500, "text/html", 1, None, None),
        (2, t(2025, 1, 11), f"{base}/2025-01/Empresas0.zip", 200, "application/zip", 10, None, [("E0", 100)]),
        (3, t(2025, 1, 12), f"{base}/2025-01/Empresas0.zip", 404, "text/html", 1, None, None),
        (4, t(2025, 1, 12), f"{base}/2025-01/Socios0.zip", None, None, None, "reset", None),
        (5, t(2025, 1, 12), f"{base}/2025-01/Socios0.zip", 200, "text/html", 5, None, None),
    ]
    fetches = spark.createDataFrame(
        rows,
        "attempt_id bigint, requested_at timestamp, url string, http_status int, content_type string, "
        "content_length bigint, error string, members array<struct<name:string,size:bigint>>",
    )
    run = tempfile.mkdtemp(prefix="status-", dir="/tmp")
    source, table, checkpoint = f"{run}/source", f"{run}/table", f"{run}/checkpoint"
    for ids in ([1, 2], [3], [4, 5]):
        fetches.where(F.col("attempt_id").isin(ids)).coalesce(1).write.mode("append").parquet(source)
        SL.stream_fetch_status(spark, SL.fetch_stream(spark, source), table, checkpoint)
    got = {r.url.rsplit("/", 1)[-1]: (r.status, r.attempts, r.ever_ok) for r in SL.read_fetch_status(spark, table).collect()}
    assert got == {"Empresas0.zip": ("not_found", 3, True), "Socios0.zip": ("bad_zip", 2, False)}
    batch = {r.url.rsplit("/", 1)[-1]: (r.status, r.attempts, r.ever_ok) for r in I.fetch_status(fetches).collect()}
    assert got == batch


def test_landing_folder_jobs_resume_as_files_arrive(spark):
    import os

    from regsnap.plans import stream_jobs
    from regsnap.sources import tables as io

    lines = made_up_partner_files(spark).collect()
    run = tempfile.mkdtemp(prefix="landing-stream-", dir="/tmp")
    landing, lake = f"{run}/landing", f"{run}/lake"
    os.makedirs(landing)

    def land_text(name):
        rows = sorted((r for r in lines if r.source_file.endswith(name)), key=lambda r: r.line_no)
        with open(os.path.join(landing, name), "w") as fh:
            fh.write("".join(r.line + "\n" for r in rows))

    land_text("S.SOCIOCSV_2024-11.csv")
    stream_jobs.stream_silver_from_landing(spark, landing, lake, "partners", AS_OF)
    stream_jobs.stream_partner_counts_from_landing(spark, landing, lake, AS_OF)
    land_text("S.SOCIOCSV_2024-12.csv")
    land_text("S.SOCIOCSV_2024-10.csv")
    silver = stream_jobs.stream_silver_from_landing(spark, landing, lake, "partners", AS_OF)
    counts = stream_jobs.stream_partner_counts_from_landing(spark, landing, lake, AS_OF)
    batch = S.parse_partners(io.read_landed_text(spark, landing, "SOCIOCSV"), AS_OF)
    assert rows_of(silver) == rows_of(batch)
    expected = rows_of(
        batch.where("cnpj IS NOT NULL AND data_origem_arquivo IS NOT NULL")
        .groupBy("cnpj", "data_origem_arquivo")
        .agg(F.count(F.lit(1)).alias("partner_rows"), F.count_distinct("nome_socio").alias("named_partners"))
    )
    assert rows_of(counts) == expected


def test_running_totals_stay_right_through_compaction_and_replays(spark):
    totals = SL.RunningTotals(tempfile.mkdtemp(prefix="totals-", dir="/tmp"), ("k",), {"rows": F.sum}, compact_every=2)
    batches = [spark.createDataFrame([(k, 1) for k in keys], "k string, rows bigint") for keys in ("aab", "bc", "a", "cc", "d")]
    for i, batch in enumerate(batches):
        totals.add(batch, i)
        totals.add(batch, i)  # replayed after a failure
    assert {r.k: r.rows for r in totals.read(spark).collect()} == {"a": 3, "b": 2, "c": 3, "d": 1}


def test_month_readiness_tells_missing_and_late_files(spark):
    t = dt.datetime
    schema = "source_file string, line_no bigint, landed_at timestamp, line string"
    # Made-up landings: October complete, November's partners late, December's missing, January's just awaited.
    companies = [("2024-10", t(2024, 10, 9)), ("2024-11", t(2024, 11, 9)), ("2024-12", t(2024, 12, 9)), ("2025-01", t(2025, 1, 9))]
    partners = [("2024-10", t(2024, 11, 8)), ("2024-11", t(2025, 1, 12))]
    run = tempfile.mkdtemp(prefix="ready-", dir="/tmp")
    for kind, landed in (("EMPRECSV", companies), ("SOCIOCSV", partners)):
        rows = [(f"l/E0003.{kind}_{month}.csv", 1, at, "") for month, at in landed]
        spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{run}/{kind}")
    for _ in range(2):
        sources = [SL.stream_lines(spark, f"{run}/{kind}") for kind in ("EMPRECSV", "SOCIOCSV")]
        SL.stream_month_readiness(spark, *sources, f"{run}/table", f"{run}/checkpoint")
    found = {(str(r.data_origem_arquivo)[:7], r.shard): r.status for r in SL.read_month_readiness(spark, f"{run}/table").collect()}
    assert found == {("2024-10", 3): "ready", ("2024-11", 3): "late", ("2024-12", 3): "overdue", ("2025-01", 3): "waiting"}
