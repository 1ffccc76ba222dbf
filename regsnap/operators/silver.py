"""Typing raw landed lines into the silver tables.

The parsers take a lines DataFrame ``(source_file, line_no, landed_at,
line)`` and return one typed row per input line.  They are narrow
(``select`` only): no shuffle, one pass, and Catalyst prunes every column the
caller does not use.  Only the code lists are aggregated (latest month per
kind, one label per code).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsnap import layouts as L
from regsnap.functions import fields as fx


# Columns taken from the file name and the run, not from the line: month
# filters on them are applied before any line is split.
PROVENANCE = ("data_carga_dados", "data_origem_arquivo")


def _as_of(as_of: str | dt.date) -> Column:
    return F.lit(str(as_of)).cast("date")


def raw_records(
    lines: DataFrame, layout: list[str], keep: tuple[str, ...] = (), count_fields: bool = False
) -> DataFrame:
    """Lines read with a fixed positional all-text layout: one string column per field.

    Quotes are removed and ``""`` undoubled; empty and missing trailing
    fields are NULL; extra fields are ignored.  ``keep`` columns (and
    ``source_file``) are passed through; ``count_fields`` adds the number of
    fields found on the line as ``field_count``.
    """
    split = fx.with_parts(lines, *keep, "source_file")
    parts = fx.parts()
    extra = [F.size(parts).alias("field_count")] if count_fields else []
    return split.select(
        *keep, "source_file", *[fx.field(parts, i + 1).alias(name) for i, name in enumerate(layout)], *extra
    )


def company_columns(as_of: str | dt.date) -> list[Column]:
    """Typed silver company columns computed from an all-text company record."""
    return [
        _as_of(as_of).alias("data_carga_dados"),
        fx.file_month("source_file").alias("data_origem_arquivo"),
        fx.digits_to_long(F.col("cnpj")).alias("cnpj"),
        fx.strip_leading(F.col("razao_social")).alias("razao_social"),
        fx.digits_to_int(F.col("natureza_juridica")).alias("natureza_juridica"),
        fx.digits_to_int(F.col("qualificao_responsavel")).alias("qualificao_responsavel"),
        fx.parse_amount(F.col("capital_social")).alias("capital_social"),
        fx.digits_to_int(F.col("cod_porte")).alias("cod_porte"),
    ]


def partner_columns(as_of: str | dt.date) -> list[Column]:
    """Typed silver partner columns computed from an all-text partner record."""
    return [
        _as_of(as_of).alias("data_carga_dados"),
        fx.file_month("source_file").alias("data_origem_arquivo"),
        fx.digits_to_long(F.col("cnpj")).alias("cnpj"),
        fx.digits_to_int(F.col("tipo_socio")).alias("tipo_socio"),
        fx.strip_leading(F.col("nome_socio")).alias("nome_socio"),
        F.col("documento_socio"),
        fx.digits_to_int(F.col("codigo_qualificacao_socio")).alias("codigo_qualificacao_socio"),
    ]


def parse_companies(lines: DataFrame, as_of: str | dt.date, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver company rows: key, name, codes, capital, size class, months.

    Field 7 (federal entity) is dropped.  Keys and codes that are not all
    digits become NULL, names lose leading spaces and tabs only, capital is a
    decimal-comma amount.  Columns named in ``keep`` are passed through first.
    """
    return type_companies(raw_records(lines, L.COMPANY_RAW_FIELDS, keep), as_of, keep)


def type_companies(raw: DataFrame, as_of: str | dt.date, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type an all-text company record (``source_file`` plus the positional fields)."""
    typed = raw.select(*keep, *company_columns(as_of))
    return fx.evaluate_once(typed, outside=PROVENANCE)


def parse_partners(lines: DataFrame, as_of: str | dt.date, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver partner rows; the document is kept exactly as read, fields 6-10 are not output."""
    return type_partners(raw_records(lines, L.PARTNER_RAW_FIELDS, keep), as_of, keep)


def type_partners(raw: DataFrame, as_of: str | dt.date, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type an all-text partner record (``source_file`` plus the positional fields)."""
    typed = raw.select(*keep, *partner_columns(as_of))
    return fx.evaluate_once(typed, outside=PROVENANCE)


def parse_establishments(lines: DataFrame) -> DataFrame:
    """Silver establishment rows: key, branch number, check digits, head-office flag, trade name."""
    raw = raw_records(lines, L.ESTABLISHMENT_RAW_FIELDS)
    typed = raw.select(
        fx.file_month("source_file").alias("data_origem_arquivo"),
        fx.digits_to_long(F.col("cnpj")).alias("cnpj"),
        F.col("cnpj_ordem"),
        F.col("cnpj_dv"),
        fx.digits_to_int(F.col("matriz_filial")).alias("matriz_filial"),
        fx.strip_leading(F.col("nome_fantasia")).alias("nome_fantasia"),
    )
    return fx.evaluate_once(typed, outside=("data_origem_arquivo",))


def lookup_codes(code_lines: DataFrame) -> DataFrame:
    """One current code table for the activity, legal-nature and qualification lists.

    Only each kind's latest snapshot month counts.  A code listed on several
    lines takes the non-NULL label of its highest line number.
    """
    parts = fx.parts()
    kind = None
    for token, name in L.LOOKUP_KINDS.items():
        cond = fx.base_name("source_file").contains(token)
        kind = F.when(cond, F.lit(name)) if kind is None else kind.when(cond, F.lit(name))
    raw_code = fx.raw_field(parts, 1)
    rows = fx.with_parts(code_lines, "source_file", "line_no").select(
        kind.alias("kind"),
        fx.file_month("source_file").alias("month"),
        F.col("line_no"),
        F.when(raw_code.rlike(fx.DIGITS_PATTERN), raw_code.try_cast("int")).alias("code"),
        raw_code.rlike(fx.DIGITS_PATTERN).alias("code_ok"),
        fx.trim_blank(fx.field(parts, 2)).alias("label"),
    )
    rows = fx.evaluate_once(rows).where(F.col("kind").isNotNull() & F.col("month").isNotNull() & F.col("code_ok"))
    # One row per kind (three kinds), so the latest-month side is broadcast.
    newest = rows.groupBy("kind").agg(F.max("month").alias("month"))
    latest = rows.join(F.broadcast(newest), ["kind", "month"])
    return latest.groupBy("kind", "code").agg(
        F.max_by("label", F.when(F.col("label").isNotNull(), F.col("line_no"))).alias("label")
    )


def bronze_records(lines: DataFrame, dataset: str) -> DataFrame:
    """All-text bronze rows: every field of the line in order, with provenance."""
    return lines.select(
        F.lit(dataset).alias("dataset"),
        F.col("source_file"),
        F.col("line_no"),
        fx.file_month("source_file").alias("snapshot_month"),
        fx.all_fields("line").alias("fields"),
    )
