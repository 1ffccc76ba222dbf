"""Streaming jobs that load a landing folder of raw text files into the lake as files arrive.

Each job keeps its checkpoint under ``<lake_dir>/_checkpoints``; rerunning it
(after a stop, or when new files have landed) resumes from there.  With
``available_now`` a run processes what has landed and stops, which suits a
scheduler; without it the query keeps running and picks up new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regsnap import layouts as L
from regsnap.plans import context as ctx
from regsnap.streaming import loads as SL

TOKENS = {"companies": L.COMPANIES_TOKEN, "partners": L.PARTNERS_TOKEN}
TABLES = {"companies": L.SILVER_COMPANIES_TABLE, "partners": L.SILVER_PARTNERS_TABLE}


def stream_silver_from_landing(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str,
    kind: str,
    as_of: str = ctx.DEFAULT_AS_OF,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> DataFrame:
    """Append typed silver rows of each newly landed file of one dataset, exactly once."""
    table = f"{lake_dir}/{TABLES[kind]}"
    checkpoint = f"{lake_dir}/_checkpoints/{TABLES[kind]}"
    source = SL.stream_lines(spark, landing_dir, fmt="text", token=TOKENS[kind], max_files=files_per_batch)
    SL.stream_silver(spark, source, kind, table, checkpoint, as_of, available_now)
    return SL.read_silver(spark, table, kind)


def stream_partner_counts_from_landing(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str,
    as_of: str = ctx.DEFAULT_AS_OF,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> DataFrame:
    """Running partner rows and named partners per company and month from landed partner files."""
    table = f"{lake_dir}/partner_counts"
    checkpoint = f"{lake_dir}/_checkpoints/partner_counts"
    source = SL.stream_lines(spark, landing_dir, fmt="text", token=L.PARTNERS_TOKEN, max_files=files_per_batch)
    SL.stream_partner_counts(spark, source, table, checkpoint, as_of, available_now)
    return SL.read_partner_counts(spark, table)
