"""Jobs over the download log and the shared-folder listing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.operators import ingest as I
from regsnap.sources import tables as io
from regsnap.sources.storage import ensure_checkpoint_dir


def _fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return io.read_table(spark, tables_dir, "archive_fetches")


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return io.read_table(spark, tables_dir, "shared_listing")


def _all_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ["company_lines", "partner_lines", "establishment_lines", "code_lines"]
    return reduce(lambda a, b: a.unionByName(b), [io.read_lines(spark, tables_dir, n) for n in names])


def ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download attempts per month, dataset, shard and outcome."""
    return I.ingest_report(_fetches(spark, tables_dir))


def tag_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed, month-tagged name of every archive member, with a safety flag."""
    return I.tag_members(_fetches(spark, tables_dir))


def land_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files the shared folder does not hold yet: the copy plan of the next run."""
    return I.land_new_files(_fetches(spark, tables_dir), _listing(spark, tables_dir))


def missing_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives no attempt has fetched successfully."""
    return I.missing_archives(_fetches(spark, tables_dir))


def verify_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copied files next to the size of the member they came from."""
    return I.verify_copies(_fetches(spark, tables_dir), _listing(spark, tables_dir))


def late_files_report(spark: SparkSession, tables_dir: str, max_lag_days: int = 45) -> DataFrame:
    """Landed files that arrived long after their snapshot month."""
    return I.late_files(_all_lines(spark, tables_dir), max_lag_days)


def delivery_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published archive's files on their way to the shared folder, and where each is stuck."""
    return I.delivery_status(_fetches(spark, tables_dir), _listing(spark, tables_dir), _all_lines(spark, tables_dir))


def fetch_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest download status of every archive (batch form of the streaming job)."""
    return I.fetch_status(_fetches(spark, tables_dir))


def ingest_snapshots(manifest: DataFrame, downloads: str, landing: str) -> DataFrame:
    """Fetch, unpack, tag and land every archive of a manifest: one outcome per archive.

    Downloads and extraction are distributed: archives are spread over tasks,
    each streaming its own bytes between shared storage paths.  ``landed``
    counts the members that reached the landing folder; ``refused`` those that
    didn't, for an unsafe name or damage.
    """
    ensure_checkpoint_dir(manifest.sparkSession)
    fetched = I.fetch_archives(manifest, downloads).checkpoint()
    ok = fetched.where(F.col("status") == "ok").select("path", "month")
    extracted = I.extract_archives(ok, landing).checkpoint()
    per_archive = extracted.groupBy(F.col("archive").alias("path")).agg(
        F.count_if(F.col("status") == "ok").alias("landed"),
        F.count_if(F.col("status") != "ok").alias("refused"),
    )
    return fetched.join(per_archive, "path", "left").select(
        "month",
        "archive",
        "url",
        "status",
        "bytes",
        F.coalesce("landed", F.lit(0)).alias("landed"),
        F.coalesce("refused", F.lit(0)).alias("refused"),
    )
