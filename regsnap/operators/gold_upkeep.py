"""Keeping the gold table up to date from the months that new files touch.

What gold needs of a company's month is one small row of facts.  Facts are
kept by month, so newly landed files only cause the facts of their own months
to be counted again, and gold is the latest recent fact of each company.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.operators.gold import flag_target, partner_summary, recent_snapshots

MONTH = "data_origem_arquivo"
VALUES = ["qtde_socios", "flag_socio_estrangeiro", "doc_alvo"]


def company_facts(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Per company and month: size class, distinct named partners and any foreign one, both NULL without partner rows.

    Repeated rows change nothing; rows without a key or month are left out.
    """
    sizes = (
        companies.where(F.col("cnpj").isNotNull() & F.col(MONTH).isNotNull())
        .groupBy("cnpj", MONTH)
        .agg(F.max("cod_porte").alias("cod_porte"))
    )
    counted = partner_summary(partners).select("cnpj", MONTH, "partners", "any_foreign")
    return sizes.join(counted, ["cnpj", MONTH], "left").select("cnpj", "cod_porte", "partners", "any_foreign", MONTH)


def gold_from_facts(facts: DataFrame, as_of: str | dt.date, days: int = 90, min_partners: int = 2) -> DataFrame:
    """The target-company table of a date, as ``gold.target_companies`` builds it from whole silver tables."""
    latest = (
        recent_snapshots(facts, as_of, days)
        .groupBy("cnpj")
        .agg(F.max(F.struct(MONTH, "cod_porte", "partners", "any_foreign")).alias("fact"))
        .where("fact.partners is not null")
    )
    return latest.select(
        F.lit(str(as_of)).cast("date").alias("data_carga_dados"),
        F.col(f"fact.{MONTH}").alias(MONTH),
        "cnpj",
        F.col("fact.partners").cast("int").alias("qtde_socios"),
        F.col("fact.any_foreign").alias("flag_socio_estrangeiro"),
        flag_target(F.col("fact.cod_porte"), F.col("fact.partners"), min_partners).alias("doc_alvo"),
    )


def changed_companies(before: DataFrame, after: DataFrame) -> DataFrame:
    """Companies that only one of two gold tables holds, or that differ in a value: ``(cnpj, change, values...)``.

    ``change`` is ``insert``, ``update`` or ``delete``; a deleted company has
    NULL values.  Dates alone are no change.
    """
    old = before.select("cnpj", F.struct(*VALUES).alias("old"))
    new = after.select("cnpj", F.struct(*VALUES).alias("new"))
    change = (
        F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(F.col("old") != F.col("new"), "update")
    )
    return (
        old.join(new, "cnpj", "full_outer")
        .withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select("cnpj", "change", "new.*")
    )
