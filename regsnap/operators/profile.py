"""Profiling and reporting: dataset sizes, value domains, top-k lists, decodes.

Top-k lists use ``orderBy().limit()`` (planned as a per-partition top-k
followed by a final merge of at most k rows per partition) or a
``row_number`` window with a ``<= k`` filter (planned with a group limit
before the shuffle), so no full sort of the data is ever needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from regsnap import layouts as L
from regsnap.functions import fields as fx
from regsnap.operators.gold import is_foreign

MASKED_PERSON = r"^\*\*\*[0-9]{6}\*\*$"
COMPANY_DOCUMENT = r"^[0-9]{14}$"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def profile_lines(lines: DataFrame) -> DataFrame:
    """Per dataset token: files, rows, least and most fields on a line."""
    return (
        lines.select(
            fx.dataset_token("source_file", L.DATASET_TOKENS).alias("dataset"),
            "source_file",
            fx.field_count("line").alias("fields"),
        )
        .groupBy("dataset")
        .agg(
            F.count_distinct("source_file").alias("files"),
            F.count(F.lit(1)).alias("rows"),
            F.min("fields").alias("min_fields"),
            F.max("fields").alias("max_fields"),
        )
    )


def column_domains(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Value frequencies of every company column and of two partner columns, NULL included."""
    company_cols = [
        "data_origem_arquivo",
        "cnpj",
        "razao_social",
        "natureza_juridica",
        "qualificao_responsavel",
        "capital_social",
        "cod_porte",
    ]
    partner_cols = ["tipo_socio", "codigo_qualificacao_socio"]

    def long_form(df: DataFrame, dataset: str, cols: list[str]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("k"), fx.as_text(F.col(c)).alias("v")) for c in cols])
        return df.select(F.lit(dataset).alias("dataset"), F.inline(pairs)).select(
            "dataset", F.col("k").alias("column_name"), F.col("v").alias("value")
        )

    both = long_form(companies, L.COMPANIES, company_cols).unionByName(
        long_form(partners, L.PARTNERS, partner_cols)
    )
    return both.groupBy("dataset", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def sorted_domain(companies: DataFrame, n: int = 100) -> DataFrame:
    """First ``n`` distinct values of chosen columns in sort order, ranked from 1.

    One scan: each row contributes one (column, sort key, text) entry per
    column; codes and capital sort ascending with NULL first, the key
    descending with NULL last.  The per-column limit is applied before the
    shuffle (group limit), so only ``n`` entries per column and task move.
    """
    ascending = ["natureza_juridica", "qualificao_responsavel", "cod_porte", "capital_social"]
    entries = []
    for name in ascending:
        v = F.col(name)
        entries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.when(v.isNull(), F.lit(0)).otherwise(F.lit(1)).alias("nulls"),
                v.cast("decimal(38,2)").alias("key"),
                fx.as_text(v).alias("value"),
            )
        )
    key = F.col("cnpj")
    entries.append(
        F.struct(
            F.lit("cnpj").alias("column_name"),
            F.when(key.isNull(), F.lit(1)).otherwise(F.lit(0)).alias("nulls"),
            (-key.cast("decimal(38,2)")).alias("key"),
            fx.as_text(key).alias("value"),
        )
    )
    distinct = companies.select(F.inline(F.array(*entries))).distinct()
    w = Window.partitionBy("column_name").orderBy("nulls", "key")
    ranked = distinct.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("column_name", "rank", "value")


def masked_document_counts(partners: DataFrame) -> DataFrame:
    """Per month: rows, masked documents, the foreign document, missing documents."""
    doc = F.col("documento_socio")
    return partners.groupBy("data_origem_arquivo").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(doc.contains("*"), F.lit(False))).alias("masked"),
        F.count_if(is_foreign(doc)).alias("foreign"),
        F.count_if(doc.isNull()).alias("missing"),
    )


def top_by_capital(companies: DataFrame, size_classes: list[int] | None = None, k: int = 50) -> DataFrame:
    """The ``k`` largest capitals per size class, ranked from 1."""
    size_classes = size_classes or [1, 3, 5]
    candidates = (
        companies.where(F.col("cod_porte").isin(size_classes) & F.col("capital_social").isNotNull())
        .select("cod_porte", "cnpj", "data_origem_arquivo", "capital_social")
        .distinct()
    )
    w = Window.partitionBy("cod_porte").orderBy(
        F.col("capital_social").desc(), F.col("cnpj").asc(), F.col("data_origem_arquivo").desc_nulls_last()
    )
    return (
        candidates.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("cod_porte", "rank", "cnpj", "data_origem_arquivo", "capital_social")
    )


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals ``value`` exactly; NULL never matches."""
    return df.where(F.col(column) == F.lit(value))


def search_names(names: DataFrame, column: str, text: str, n: int = 100) -> DataFrame:
    """Up to ``n`` distinct non-empty names containing ``text``, in code-point order, ranked."""
    c = F.col(column)
    top = names.where(c.isNotNull() & (c != "") & c.contains(text)).select(c).distinct().orderBy(c).limit(n)
    return top.select(F.row_number().over(Window.orderBy(c)).cast("int").alias("rank"), c.alias(column))


def null_counts(df: DataFrame, dataset: str, columns: list[str]) -> DataFrame:
    """Per month and column: rows and NULL rows."""
    agg = df.groupBy("data_origem_arquivo").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in columns])
    return agg.select(F.lit(dataset).alias("dataset"), "data_origem_arquivo", "rows", F.inline(pairs)).select(
        "dataset", "data_origem_arquivo", "column_name", "rows", "nulls"
    )


def snapshot_counts(lines: DataFrame, tokens: list[str]) -> DataFrame:
    """Per dataset and file month: files, rows, distinct (file, line) and distinct keys."""
    key = fx.digits_to_long(fx.field(fx.parts(), 1))
    return (
        fx.with_parts(lines, "source_file", "line_no")
        .select(
            fx.dataset_token("source_file", tokens).alias("dataset"),
            fx.file_month("source_file").alias("snapshot_month"),
            "source_file",
            "line_no",
            key.alias("cnpj"),
        )
        .groupBy("dataset", "snapshot_month")
        .agg(
            F.count_distinct("source_file").alias("files"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("source_file", "line_no").alias("distinct_rows"),
            F.count_distinct("cnpj").alias("companies"),
        )
    )


def capital_quantiles(companies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of capital per size class, with exact counts.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at
    most n/accuracy), merged map-side, so a large class never sorts.
    """
    rows = companies.where(F.col("capital_social").isNotNull() & F.col("cod_porte").isNotNull())
    q = F.percentile_approx("capital_social", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("cod_porte").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "cod_porte",
        "n",
        F.col("q")[0].cast("decimal(15,2)").alias("p50"),
        F.col("q")[1].cast("decimal(15,2)").alias("p90"),
        F.col("q")[2].cast("decimal(15,2)").alias("p99"),
    )


def approx_distinct_partners(partners: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: estimated distinct named partners and companies (HyperLogLog++), exact rows."""
    named = F.when(F.col("nome_socio").isNotNull(), F.struct("documento_socio", "nome_socio"))
    return (
        partners.where(F.col("data_origem_arquivo").isNotNull())
        .groupBy("data_origem_arquivo")
        .agg(
            F.approx_count_distinct(named, rsd).cast("double").alias("partners"),
            F.approx_count_distinct("cnpj", rsd).cast("double").alias("companies"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def document_kind(doc: Column) -> Column:
    """Kind of partner document: missing, foreign, masked_person, company or other."""
    return (
        F.when(doc.isNull(), F.lit("missing"))
        .when(doc == L.FOREIGN_DOCUMENT, F.lit("foreign"))
        .when(doc.rlike(MASKED_PERSON), F.lit("masked_person"))
        .when(doc.rlike(COMPANY_DOCUMENT), F.lit("company"))
        .otherwise(F.lit("other"))
    )


def partner_document_kinds(partners: DataFrame) -> DataFrame:
    return (
        partners.select("data_origem_arquivo", "tipo_socio", document_kind(F.col("documento_socio")).alias("kind"))
        .groupBy("data_origem_arquivo", "tipo_socio", "kind")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def partner_roles(partners: DataFrame, codes: DataFrame) -> DataFrame:
    """Distinct partners per month and qualification code, with the code's label."""
    counted = (
        partners.where(F.col("data_origem_arquivo").isNotNull())
        .groupBy("data_origem_arquivo", "codigo_qualificacao_socio")
        .agg(F.count_distinct(F.struct("cnpj", "documento_socio", "nome_socio")).alias("partners"))
    )
    labels = codes.where(F.col("kind") == "qualificacao").select(
        F.col("code").alias("codigo_qualificacao_socio"), "label"
    )
    return counted.join(labels, "codigo_qualificacao_socio", "left").select(
        "data_origem_arquivo", "codigo_qualificacao_socio", "label", "partners"
    )


def shared_masked_documents(partners: DataFrame, month: str) -> DataFrame:
    """Masked person documents carried by two or more distinct names in a month."""
    rows = partners.where(
        (F.col("data_origem_arquivo") == F.lit(month).cast("date"))
        & (F.col("tipo_socio") == 2)
        & F.col("nome_socio").isNotNull()
        & F.col("documento_socio").rlike(MASKED_PERSON)
    )
    return (
        rows.groupBy("documento_socio")
        .agg(F.count_distinct("nome_socio").alias("names"), F.count_distinct("cnpj").alias("companies"))
        .where(F.col("names") >= 2)
    )


def top_partners(partners: DataFrame, month: str, n: int = 100) -> DataFrame:
    """The ``n`` persons (document and name) who are partners in the most companies in a month."""
    rows = partners.where(
        (F.col("data_origem_arquivo") == F.lit(month).cast("date"))
        & (F.col("tipo_socio") == 2)
        & F.col("cnpj").isNotNull()
        & F.col("documento_socio").isNotNull()
        & F.col("nome_socio").isNotNull()
    )
    counted = rows.groupBy("documento_socio", "nome_socio").agg(F.count_distinct("cnpj").alias("companies"))
    order = [F.col("companies").desc(), F.col("documento_socio").asc(), F.col("nome_socio").asc()]
    top = counted.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "documento_socio",
        "nome_socio",
        "companies",
    )


def largest_partner_lists(partners: DataFrame, month: str, n: int = 20) -> DataFrame:
    """The ``n`` companies with the most distinct named partners in a month."""
    rows = partners.where(
        (F.col("data_origem_arquivo") == F.lit(month).cast("date")) & F.col("cnpj").isNotNull()
    )
    named = F.when(F.col("nome_socio").isNotNull(), F.struct("documento_socio", "nome_socio"))
    counted = rows.groupBy("cnpj").agg(F.count_distinct(named).alias("partners"))
    order = [F.col("partners").desc(), F.col("cnpj").asc()]
    top = counted.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "cnpj", "partners")


def qualification_labels(codes: DataFrame) -> DataFrame:
    """Labels of the qualification codes that carry one: at most as many rows as there are listed codes."""
    return codes.where(
        (F.col("kind") == "qualificacao")
        & F.col("code").isin(L.QUALIFICATION_CODES_WITH_LABEL)
        & F.col("label").isNotNull()
    ).select(F.col("code").alias("qualificao_responsavel"), F.col("label"))


def qualification_label() -> Column:
    """The joined label, or the default one."""
    return F.coalesce(F.col("label"), F.lit(L.UNKNOWN_QUALIFICATION_LABEL))


def decode_qualification(companies: DataFrame, codes: DataFrame) -> DataFrame:
    """Every company row with its responsible's qualification label, or the default label."""
    joined = companies.join(F.broadcast(qualification_labels(codes)), "qualificao_responsavel", "left")
    return joined.select(
        "cnpj",
        "data_origem_arquivo",
        "qualificao_responsavel",
        qualification_label().alias("desc_qualificacao_responsavel"),
    )


def decode_legal_nature(companies: DataFrame, codes: DataFrame) -> DataFrame:
    """Distinct companies per month and legal nature, with the nature's label."""
    counted = (
        companies.where(F.col("cnpj").isNotNull())
        .groupBy("data_origem_arquivo", "natureza_juridica")
        .agg(F.count_distinct("cnpj").alias("companies"))
    )
    labels = codes.where(F.col("kind") == "natureza").select(F.col("code").alias("natureza_juridica"), "label")
    return counted.join(labels, "natureza_juridica", "left").select(
        "data_origem_arquivo", "natureza_juridica", "label", "companies"
    )


def establishments_per_company(establishments: DataFrame, companies: DataFrame) -> DataFrame:
    """Head offices and branches per company and month, and whether the company row exists."""
    e = establishments.where(F.col("cnpj").isNotNull() & F.col("data_origem_arquivo").isNotNull())
    counted = e.groupBy("cnpj", "data_origem_arquivo").agg(
        F.count_distinct(F.when(F.col("matriz_filial") == 1, F.col("cnpj_ordem"))).alias("head_offices"),
        F.count_distinct(F.when(F.col("matriz_filial") == 2, F.col("cnpj_ordem"))).alias("branches"),
    )
    known = (
        companies.where(F.col("cnpj").isNotNull() & F.col("data_origem_arquivo").isNotNull())
        .select("cnpj", "data_origem_arquivo")
        .distinct()
        .withColumn("has_company", F.lit(True))
    )
    return counted.join(known, ["cnpj", "data_origem_arquivo"], "left").select(
        "cnpj",
        "data_origem_arquivo",
        "head_offices",
        "branches",
        F.coalesce(F.col("has_company"), F.lit(False)).alias("has_company"),
    )
