"""Where jobs keep their tables, and how they read their inputs.

Jobs take the folder holding the raw tables as an argument.  Output tables
go under a lake root: the session setting ``spark.regsnap.lake`` when set,
otherwise the session's warehouse directory.  Each job keeps its tables in
its own folder below the root, keyed by the input folder, so reruns of a job
over the same input find (and replace or resume) their own earlier output.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from regsnap.operators import silver as S
from regsnap.sources import tables as io
from regsnap.sources.storage import ensure_checkpoint_dir, lake_base

__all__ = ["ensure_checkpoint_dir", "lake_base"]

DEFAULT_AS_OF = "2025-01-31"

def job_dir(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Folder of one job's tables for one input folder."""
    norm = os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir
    tag = os.path.basename(norm.rstrip("/")) + "-" + hashlib.sha1(norm.encode()).hexdigest()[:8]
    return f"{lake_base(spark)}/regsnap/{tag}/{job}"


def company_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return io.read_lines(spark, tables_dir, "company_lines")


def partner_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return io.read_lines(spark, tables_dir, "partner_lines")


def establishment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return io.read_lines(spark, tables_dir, "establishment_lines")


def code_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return io.read_lines(spark, tables_dir, "code_lines")


def silver_companies_view(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Silver company rows parsed on the fly from the raw lines."""
    return S.parse_companies(company_lines(spark, tables_dir), as_of)


def silver_partners_view(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Silver partner rows parsed on the fly from the raw lines."""
    return S.parse_partners(partner_lines(spark, tables_dir), as_of)


def silver_establishments_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.parse_establishments(establishment_lines(spark, tables_dir))


def lookup_codes_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.lookup_codes(code_lines(spark, tables_dir))
