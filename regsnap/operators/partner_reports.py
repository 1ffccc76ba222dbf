"""Reports on partner fields that the silver table drops, and on partners apart from their company's file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsnap import layouts as L
from regsnap.functions import fields as fx
from regsnap.operators import silver as S


def _typed_with(lines: DataFrame, as_of: str | dt.date, *raw_fields: str) -> DataFrame:
    """Silver partner rows with some of the raw fields beside them."""
    return S.type_partners(S.raw_records(lines, L.PARTNER_RAW_FIELDS), as_of, raw_fields)


def partner_age_bands(partner_lines: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Rows and different partners per snapshot month and age band; unreadable bands and months are groups too."""
    partner = F.struct("cnpj", "documento_socio", "nome_socio")
    return (
        _typed_with(partner_lines, as_of, "faixa_etaria")
        .groupBy("data_origem_arquivo", fx.digits_to_int(F.col("faixa_etaria")).alias("faixa_etaria"))
        .agg(F.count(F.lit(1)).alias("partner_rows"), F.count_distinct(partner).alias("partners"))
    )


def co_responsible_report(partner_lines: DataFrame, codes: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Partner rows that name a co-responsible person, per month and that person's qualification."""
    document, name, code = "documento_co_responsavel", "nome_co_responsavel", "codigo_qualificacao_co_responsavel"
    person = F.struct(F.col(document), fx.strip_leading(F.col(name)))
    counted = (
        _typed_with(partner_lines, as_of, document, name, code)
        .where(F.col(name).rlike(r"\S"))
        .groupBy("data_origem_arquivo", fx.digits_to_int(F.col(code)).alias(code))
        .agg(
            F.count(F.lit(1)).alias("partner_rows"),
            F.count_distinct(person).alias("co_responsibles"),
            F.count_distinct("cnpj").alias("companies"),
        )
    )
    labels = codes.where("kind = 'qualificacao'").select(F.col("code").alias(code), "label")
    return counted.join(labels, code, "left").select(
        "data_origem_arquivo", code, "label", "partner_rows", "co_responsibles", "companies"
    )


def file_shard() -> Column:
    """The shard number in a landed file's name: the four digits after its first letter."""
    return F.regexp_extract(fx.base_name("source_file"), r"^[A-Za-z]([0-9]{4})(?![0-9])", 1).try_cast("int")


def cross_shard_partners(company_lines: DataFrame, partner_lines: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Partner rows whose company has rows in the same month, but none in the same shard.

    Rows are counted per company, month and shard before they meet, so a
    company with very many partners joins as a few rows.
    """
    keys = ["data_origem_arquivo", "cnpj"]
    usable = F.col("cnpj").isNotNull() & F.col("data_origem_arquivo").isNotNull() & F.col("shard").isNotNull()
    companies = S.parse_companies(company_lines.withColumn("shard", file_shard()), as_of, ("shard",)).where(usable)
    partners = S.parse_partners(partner_lines.withColumn("shard", file_shard()), as_of, ("shard",)).where(usable)
    shards = companies.groupBy(*keys).agg(F.array_sort(F.collect_set("shard")).alias("company_shards"))
    counted = partners.groupBy(*keys, F.col("shard").alias("partner_shard")).agg(F.count(F.lit(1)).alias("partner_rows"))
    return (
        counted.join(shards, keys)
        .where(~F.array_contains("company_shards", F.col("partner_shard")))
        .select(*keys, "partner_shard", "company_shards", "partner_rows")
    )
