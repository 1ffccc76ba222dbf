"""Company profiles for lookup, and the branches that companies open and close."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsnap.operators import gold as G
from regsnap.operators import profile as P
from regsnap.operators.frames import reuse

COMPANY = 1
KEY = ["cnpj", "data_origem_arquivo"]
HEAD_OFFICE, BRANCH = 1, 2


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("cnpj").isNotNull() & F.col("data_origem_arquivo").isNotNull())


def establishment_history(establishments: DataFrame) -> DataFrame:
    """Head offices and branches per company and month, with the branches opened and closed since the month before.

    Every row speaks for its own month and, as what was there before, for the
    next; so both months meet in one aggregation and no join is needed.
    """
    month = F.col("data_origem_arquivo")
    is_branch = F.coalesce(F.col("matriz_filial") == BRANCH, F.lit(False))
    is_head = F.coalesce(F.col("matriz_filial") == HEAD_OFFICE, F.lit(False))
    no = F.lit(False)

    def state(at: Column, seen: Column, head: Column, now: Column, before: Column) -> Column:
        return F.struct(
            at.alias("data_origem_arquivo"), seen.alias("seen"), head.alias("head"), now.alias("now"), before.alias("before")
        )

    states = F.array(
        state(month, F.lit(True), is_head, is_branch, no), state(F.add_months(month, 1), no, no, no, is_branch)
    )
    offices = (
        _keyed(establishments)
        .select("cnpj", "cnpj_ordem", F.inline(states))
        .groupBy(*KEY, "cnpj_ordem")
        .agg(*[F.bool_or(c).alias(c) for c in ("seen", "head", "now", "before")])
    )
    numbered = F.col("cnpj_ordem").isNotNull()
    counted = reuse(
        offices.groupBy(*KEY).agg(
            F.bool_or("seen").alias("seen"),
            F.count_if(numbered & F.col("head")).alias("head_offices"),
            F.count_if(numbered & F.col("now")).alias("branches"),
            F.count_if(numbered & F.col("now") & ~F.col("before")).alias("branches_opened"),
            F.count_if(numbered & F.col("before") & ~F.col("now")).alias("branches_closed"),
        )
    )
    months = counted.where("seen").select("data_origem_arquivo").distinct()
    after = months.select(F.add_months("data_origem_arquivo", 1).alias("data_origem_arquivo"), F.lit(True).alias("follows"))
    known = months.join(after, "data_origem_arquivo", "left")  # a row for each month
    changes = [F.when(F.col("follows"), F.col(c)).alias(c) for c in ("branches_opened", "branches_closed")]
    return counted.join(F.broadcast(known), "data_origem_arquivo").select(*KEY, "head_offices", "branches", *changes)


def companies_owned(partners: DataFrame) -> DataFrame:
    """Other companies in which each company is a partner, per month."""
    document = F.col("documento_socio")
    owner = F.when(document.rlike(r"^[0-9]{14}\z"), document.substr(1, 8).cast("bigint"))
    return (
        _keyed(partners)
        .where((F.col("tipo_socio") == COMPANY) & (owner != F.col("cnpj")))
        .groupBy(owner.alias("owner"), "data_origem_arquivo")
        .agg(F.count_distinct("cnpj").alias("companies_owned"))
        .withColumnRenamed("owner", "cnpj")
    )


def company_profiles(deduped: DataFrame, partners: DataFrame, establishments: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per company: its latest values with labels, trade name, branches, partners and holdings.

    Partners and establishments are counted per company and month before they
    meet the companies, so large companies join as single rows.  Counts are
    null for months in which no company has such rows.
    """
    values = F.struct("razao_social", "natureza_juridica", "qualificao_responsavel", "capital_social", "cod_porte")
    latest = reuse(
        deduped.groupBy("cnpj")
        .agg(
            F.min("data_origem_arquivo").alias("first_month"),
            F.max(F.struct("data_origem_arquivo", values.alias("values"))).alias("last"),
        )
        .select("cnpj", "first_month", "last.data_origem_arquivo", "last.values.*")
    )
    (newest,) = latest.agg(F.max("data_origem_arquivo")).first()
    head_office = F.col("matriz_filial") == HEAD_OFFICE
    offices = reuse(
        _keyed(establishments)
        .groupBy(*KEY)
        .agg(
            F.min(F.when(head_office, F.col("nome_fantasia"))).alias("nome_fantasia"),
            F.count_distinct(F.when(F.col("matriz_filial") == BRANCH, F.col("cnpj_ordem"))).alias("branches"),
        )
    )
    members = reuse(G.partner_summary(partners).drop("partner_rows"))
    owned = companies_owned(partners)

    def months(df: DataFrame, name: str) -> DataFrame:
        return F.broadcast(df.select("data_origem_arquivo").distinct().withColumn(name, F.lit(True)))

    def known(name: str, flag: str, default: int | bool) -> Column:
        return F.when(F.col(flag), F.coalesce(name, F.lit(default))).alias(name)

    natures = codes.where("kind = 'natureza'").select(F.col("code").alias("natureza_juridica"), F.col("label").alias("natureza"))
    responsible = P.qualification_labels(codes)
    return (
        latest.join(natures, "natureza_juridica", "left")
        .join(F.broadcast(responsible), "qualificao_responsavel", "left")
        .join(offices, KEY, "left")
        .join(members, KEY, "left")
        .join(owned, KEY, "left")
        .join(months(offices, "has_offices"), "data_origem_arquivo", "left")
        .join(months(members, "has_partners"), "data_origem_arquivo", "left")
        .select(
            *KEY,
            "first_month",
            (F.col("data_origem_arquivo") == F.lit(newest)).alias("active"),
            "razao_social",
            "natureza",
            P.qualification_label().alias("desc_qualificacao_responsavel"),
            "capital_social",
            "cod_porte",
            "nome_fantasia",
            known("branches", "has_offices", 0),
            known("partners", "has_partners", 0),
            known("any_foreign", "has_partners", False),
            known("companies_owned", "has_partners", 0),
        )
    )
