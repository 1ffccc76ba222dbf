"""Profiling, reporting and history jobs over the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap import layouts as L
from regsnap.functions import fields as fx
from regsnap.operators import company_reports as C
from regsnap.operators import history as H
from regsnap.operators import ownership as O
from regsnap.operators import partner_reports as R
from regsnap.operators import persons
from regsnap.operators import profile as P
from regsnap.plans import context as ctx
from regsnap.sources import tables as io

DEFAULT_MONTH = "2025-01-01"


def _lines(spark: SparkSession, tables_dir: str, names: list[str]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [io.read_lines(spark, tables_dir, n) for n in names])


def profile_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, rows and field counts of each raw dataset."""
    return P.profile_lines(
        _lines(spark, tables_dir, ["company_lines", "partner_lines", "establishment_lines", "code_lines"])
    )


def column_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value frequencies of the company columns and of partner type and qualification."""
    return P.column_domains(ctx.silver_companies_view(spark, tables_dir), ctx.silver_partners_view(spark, tables_dir))


def sorted_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 100 distinct values of chosen company columns, in sort order."""
    return P.sorted_domain(ctx.silver_companies_view(spark, tables_dir))


def count_masked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner rows with masked, foreign and missing documents per month."""
    return P.masked_document_counts(ctx.silver_partners_view(spark, tables_dir))


def top_by_capital(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 largest capitals in each of size classes 1, 3 and 5."""
    return P.top_by_capital(ctx.silver_companies_view(spark, tables_dir), [1, 3, 5], 50)


def filter_companies(spark: SparkSession, tables_dir: str, column: str = "cod_porte", value=5) -> DataFrame:
    """Silver company rows whose chosen column equals a value."""
    return P.filter_equals(ctx.silver_companies_view(spark, tables_dir), column, value)


def search_establishment_names(spark: SparkSession, tables_dir: str, text: str = "RA", n: int = 100) -> DataFrame:
    """Up to 100 distinct establishment trade names containing a text, in order."""
    lines = ctx.establishment_lines(spark, tables_dir)
    names = fx.with_parts(lines).select(fx.raw_field(fx.parts(), 5).alias("nome_fantasia"))
    return P.search_names(names, "nome_fantasia", text, n)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per silver column and month, to track parse losses."""
    company_cols = ["cnpj", "razao_social", "natureza_juridica", "qualificao_responsavel", "capital_social", "cod_porte"]
    partner_cols = ["cnpj", "tipo_socio", "nome_socio", "documento_socio", "codigo_qualificacao_socio"]
    return P.null_counts(ctx.silver_companies_view(spark, tables_dir), L.COMPANIES, company_cols).unionByName(
        P.null_counts(ctx.silver_partners_view(spark, tables_dir), L.PARTNERS, partner_cols)
    )


def snapshot_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, rows and distinct companies per dataset and snapshot month."""
    lines = _lines(spark, tables_dir, ["company_lines", "partner_lines", "establishment_lines"])
    return P.snapshot_counts(lines, [L.COMPANIES_TOKEN, L.PARTNERS_TOKEN, L.ESTABLISHMENTS_TOKEN])


def capital_quantiles_by_size(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Approximate capital percentiles per size class in one snapshot month."""
    deduped = H.dedupe_snapshot_rows(ctx.company_lines(spark, tables_dir), ctx.DEFAULT_AS_OF)
    return P.capital_quantiles(deduped.where(F.col("data_origem_arquivo") == F.lit(month).cast("date")))


def approx_distinct_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct partners and companies per month, with exact row counts."""
    return P.approx_distinct_partners(ctx.silver_partners_view(spark, tables_dir))


def partner_document_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner rows per month and type by kind of document."""
    return P.partner_document_kinds(ctx.silver_partners_view(spark, tables_dir))


def partner_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct partners per month and qualification code, with the code's label."""
    return P.partner_roles(ctx.silver_partners_view(spark, tables_dir), ctx.lookup_codes_view(spark, tables_dir))


def shared_masked_documents(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Masked person documents standing for several different names."""
    return P.shared_masked_documents(ctx.silver_partners_view(spark, tables_dir), month)


def top_partners(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, n: int = 100) -> DataFrame:
    """The persons who are partners in the most companies in a month."""
    return P.top_partners(ctx.silver_partners_view(spark, tables_dir), month, n)


def largest_partner_lists(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, n: int = 20) -> DataFrame:
    """The companies with the most distinct partners in a month."""
    return P.largest_partner_lists(ctx.silver_partners_view(spark, tables_dir), month, n)


def decode_qualification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every company row with its responsible's qualification label."""
    return P.decode_qualification(ctx.silver_companies_view(spark, tables_dir), ctx.lookup_codes_view(spark, tables_dir))


def decode_legal_nature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies per month and legal nature, with the nature's label."""
    return P.decode_legal_nature(ctx.silver_companies_view(spark, tables_dir), ctx.lookup_codes_view(spark, tables_dir))


def establishments_per_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head offices and branches per company and month, and whether the company row exists."""
    return P.establishments_per_company(
        ctx.silver_establishments_view(spark, tables_dir), ctx.silver_companies_view(spark, tables_dir)
    )


# --- history -----------------------------------------------------------------------------


def dedupe_snapshot_rows(spark: SparkSession, tables_dir: str, as_of: str = ctx.DEFAULT_AS_OF) -> DataFrame:
    """One silver company row per company and month."""
    return H.dedupe_snapshot_rows(ctx.company_lines(spark, tables_dir), as_of)


def capital_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies whose capital changed from the previous month."""
    return H.capital_changes(dedupe_snapshot_rows(spark, tables_dir))


def size_class_migrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transitions between size classes from each month to the next."""
    return H.size_class_migrations(dedupe_snapshot_rows(spark, tables_dir))


def company_changes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appeared, vanished and changed companies per month."""
    return H.company_changes_by_month(dedupe_snapshot_rows(spark, tables_dir))


def partner_entries_exits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partners who entered or left each company between consecutive months."""
    return H.partner_changes(ctx.silver_partners_view(spark, tables_dir))


# --- ownership graph ----------------------------------------------------------------------


def corporate_groups(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Companies linked by company-to-company ownership, grouped."""
    ctx.ensure_checkpoint_dir(spark)
    edges = O.ownership_edges(ctx.silver_partners_view(spark, tables_dir), month)
    return O.connected_groups(edges)


def ultimate_owners(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Top-level owning companies of each owned company and the shortest chain to each."""
    ctx.ensure_checkpoint_dir(spark)
    edges = O.ownership_edges(ctx.silver_partners_view(spark, tables_dir), month)
    return O.ultimate_owners(edges)


def foreign_ownership_chains(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Companies with a foreign partner, their own or one of the companies that own them."""
    ctx.ensure_checkpoint_dir(spark)
    partners = ctx.silver_partners_view(spark, tables_dir)
    in_month = F.col("data_origem_arquivo") == F.lit(month).cast("date")
    foreign = partners.where(in_month & (F.col("documento_socio") == L.FOREIGN_DOCUMENT)).select("cnpj")
    return O.foreign_chains(O.ownership_edges(partners, month), foreign)


def link_company_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies that are partners elsewhere, linked to their own registry record by document or name."""
    return O.link_owners(ctx.silver_companies_view(spark, tables_dir), ctx.silver_partners_view(spark, tables_dir))


def partner_age_bands(spark: SparkSession, tables_dir: str, as_of: str = ctx.DEFAULT_AS_OF) -> DataFrame:
    """Partners per snapshot month and age band."""
    return R.partner_age_bands(ctx.partner_lines(spark, tables_dir), as_of)


def co_responsible_report(spark: SparkSession, tables_dir: str, as_of: str = ctx.DEFAULT_AS_OF) -> DataFrame:
    """Partner rows with a co-responsible person, per month and that person's qualification."""
    return R.co_responsible_report(ctx.partner_lines(spark, tables_dir), ctx.lookup_codes_view(spark, tables_dir), as_of)


def cross_shard_partners(spark: SparkSession, tables_dir: str, as_of: str = ctx.DEFAULT_AS_OF) -> DataFrame:
    """Partner rows whose company sits in other shard files of the same month."""
    return R.cross_shard_partners(ctx.company_lines(spark, tables_dir), ctx.partner_lines(spark, tables_dir), as_of)


def company_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per company: latest values and labels, trade name, branches, partners and holdings."""
    return C.company_profiles(
        dedupe_snapshot_rows(spark, tables_dir),
        ctx.silver_partners_view(spark, tables_dir),
        ctx.silver_establishments_view(spark, tables_dir),
        ctx.lookup_codes_view(spark, tables_dir),
    )


def establishment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head offices and branches per company and month, with branches opened and closed."""
    return C.establishment_history(ctx.silver_establishments_view(spark, tables_dir))


def resolve_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons behind differently spelled partner names, with the companies of each."""
    return persons.resolve_persons(ctx.silver_partners_view(spark, tables_dir))


def successor_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies that vanished, with later companies that some of their partners opened."""
    return persons.successor_companies(dedupe_snapshot_rows(spark, tables_dir), ctx.silver_partners_view(spark, tables_dir))
