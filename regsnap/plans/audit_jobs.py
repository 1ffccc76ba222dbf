"""Jobs that audit raw landed lines and silver rows for parsing damage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from regsnap import layouts as L
from regsnap.operators import audits as A
from regsnap.plans import context as ctx
from regsnap.sources import tables as io


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def audit_leading_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw company and partner names that begin with a space or tab."""
    return A.leading_space_names(ctx.company_lines(spark, tables_dir), L.COMPANIES, 2).unionByName(
        A.leading_space_names(ctx.partner_lines(spark, tables_dir), L.PARTNERS, 3)
    )


def audit_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company names that contain a double quote after parsing."""
    return A.names_with_quotes(ctx.silver_companies_view(spark, tables_dir))


def audit_merged_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company lines a backslash-escaping reader would merge, and names holding a separator."""
    return A.merged_field_lines(ctx.company_lines(spark, tables_dir))


def audit_shifted_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company rows whose qualification column holds an amount under backslash escaping."""
    return A.shifted_columns(ctx.company_lines(spark, tables_dir))


def split_merged_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company names holding ';' split into parts and flattened back."""
    return A.split_merged_names(ctx.silver_companies_view(spark, tables_dir))


def audit_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capital texts that cannot be read as an amount, with their frequency."""
    return A.unreadable_amounts(ctx.company_lines(spark, tables_dir))


def all_lines(spark: SparkSession, tables_dir: str, names: list[str]) -> DataFrame:
    return _union([io.read_lines(spark, tables_dir, n) for n in names])


def audit_file_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files whose names carry no readable snapshot month."""
    lines = all_lines(spark, tables_dir, ["company_lines", "partner_lines", "establishment_lines", "code_lines"])
    return A.unreadable_file_months(lines)


def key_format_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw company keys that are not exactly eight digits, by dataset and fault."""
    return _union(
        [
            A.key_faults(ctx.company_lines(spark, tables_dir), L.COMPANIES),
            A.key_faults(ctx.partner_lines(spark, tables_dir), L.PARTNERS),
            A.key_faults(ctx.establishment_lines(spark, tables_dir), L.ESTABLISHMENTS),
        ]
    )


def encoding_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company and partner names whose accents were mangled by a wrong charset conversion."""
    return A.mangled_names(ctx.silver_companies_view(spark, tables_dir), L.COMPANIES, "razao_social").unionByName(
        A.mangled_names(ctx.silver_partners_view(spark, tables_dir), L.PARTNERS, "nome_socio")
    )


def duplicate_records_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: repeated records and re-landed copies."""
    lines = all_lines(spark, tables_dir, ["company_lines", "partner_lines", "establishment_lines"])
    return A.duplicate_records(lines)


def _validate(spark: SparkSession, tables_dir: str, which: str) -> DataFrame:
    if which == "companies":
        checked = A.validate_company_lines(ctx.company_lines(spark, tables_dir), ctx.DEFAULT_AS_OF)
        table = L.SILVER_COMPANIES_TABLE
    else:
        checked = A.validate_partner_lines(ctx.partner_lines(spark, tables_dir), ctx.DEFAULT_AS_OF)
        table = L.SILVER_PARTNERS_TABLE
    base = ctx.job_dir(spark, tables_dir, f"validate_{which}")
    # One pass over the input: lines are split, checked and typed once, stored, then routed.
    checked_path = f"{base}/_checked"
    io.replace_table(checked, checked_path)
    stored = spark.read.parquet(checked_path)
    io.write_months(stored.where("accepted").select("silver.*"), f"{base}/{table}")
    io.replace_table(
        stored.where("NOT accepted").select("source_file", "line_no", "landed_at", "line", "reasons"),
        f"{base}/quarantine",
    )
    return stored.select("source_file", "line_no", "line", "cnpj", "accepted", "reasons")


def validate_company_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company lines split into accepted typed rows and quarantined rows with reasons."""
    return _validate(spark, tables_dir, "companies")


def validate_partner_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner lines split into accepted typed rows and quarantined rows with reasons."""
    return _validate(spark, tables_dir, "partners")
