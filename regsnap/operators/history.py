"""Company and partner changes across snapshot months.

Companies have one row a month, so a window over a company's months compares
each with the one before in a single shuffle.  Partners are compared by
joining a month's rows with those of the month before, shifted forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from regsnap.operators import silver as S
from regsnap.operators.frames import reuse

COMPANY_VALUES = ["razao_social", "natureza_juridica", "qualificao_responsavel", "capital_social", "cod_porte"]
SILVER_COMPANY_COLUMNS = ["data_carga_dados", "data_origem_arquivo", "cnpj"] + COMPANY_VALUES


def dedupe_snapshot_rows(company_lines: DataFrame, as_of: str) -> DataFrame:
    """One silver company row per (cnpj, month), both non-NULL.

    Among a key's lines in a month the row of the latest landed line wins
    (then greatest file name, then greatest line number).  ``max_by`` is a
    partial aggregate, so duplicates collapse map-side before the shuffle.
    """
    ordered = company_lines.withColumn("_order", F.struct("landed_at", "source_file", "line_no"))
    rows = S.parse_companies(ordered, as_of, keep=("_order",)).where(
        F.col("cnpj").isNotNull() & F.col("data_origem_arquivo").isNotNull()
    )
    best = rows.groupBy("cnpj", "data_origem_arquivo").agg(
        F.max_by(F.struct("data_carga_dados", *COMPANY_VALUES), F.col("_order")).alias("row")
    )
    # The grouping columns themselves, so that a filter on them goes below the aggregate.
    keys = ("cnpj", "data_origem_arquivo")
    return best.select(*[F.col(c if c in keys else f"row.{c}").alias(c) for c in SILVER_COMPANY_COLUMNS])


def with_previous_month(deduped: DataFrame, cols: list[str]) -> DataFrame:
    """Each company's months with the values of the calendar month before, as ``prev``, null if it has no row.

    ``next_month`` is the company's next month with a row.  One shuffle on the
    company key carries only the named columns.
    """
    months = Window.partitionBy("cnpj").orderBy("data_origem_arquivo")
    before = F.lag(F.struct("data_origem_arquivo", *cols)).over(months)
    return (
        deduped.select("cnpj", "data_origem_arquivo", *cols)
        .withColumns({"prev": before, "next_month": F.lead("data_origem_arquivo").over(months)})
        .withColumn(
            "prev",
            F.when(F.col("prev.data_origem_arquivo") == F.add_months("data_origem_arquivo", -1), F.col("prev")),
        )
    )


def capital_changes(deduped: DataFrame) -> DataFrame:
    """Companies whose capital changed from the previous calendar month."""
    old, new = F.col("prev.capital_social"), F.col("capital_social")
    return (
        with_previous_month(deduped, ["capital_social"])
        .where(old.isNotNull() & new.isNotNull() & (old != new))
        .select(
            "cnpj",
            "data_origem_arquivo",
            old.alias("old_capital"),
            new.alias("new_capital"),
            (new - old).cast("decimal(16,2)").alias("delta"),
        )
    )


def size_class_migrations(deduped: DataFrame) -> DataFrame:
    """Companies per (month, size class in the previous month, size class now)."""
    return (
        with_previous_month(deduped, ["cod_porte"])
        .where(F.col("prev").isNotNull())
        .groupBy("data_origem_arquivo", F.col("prev.cod_porte").alias("from_porte"), F.col("cod_porte").alias("to_porte"))
        .agg(F.count(F.lit(1)).alias("companies"))
    )


def company_changes_by_month(deduped: DataFrame) -> DataFrame:
    """Per month with a previous month present: appeared, vanished and changed companies.

    A row tells what happened in its own month, and that the company vanished
    in the month after if it has no row there.
    """
    compared = {"name_changed": "razao_social", "capital_changed": "capital_social", "size_changed": "cod_porte"}
    rows = with_previous_month(deduped, list(compared.values()))
    seen_before = F.col("prev").isNotNull()
    own = {"present": F.lit(True), "appeared": ~seen_before, "vanished": F.lit(False)} | {
        name: seen_before & ~F.col(c).eqNullSafe(F.col(f"prev.{c}")) for name, c in compared.items()
    }
    month_after = F.add_months("data_origem_arquivo", 1)
    gone = dict.fromkeys(own, F.lit(False)) | {"vanished": ~month_after.eqNullSafe(F.col("next_month"))}
    events = [
        F.struct(month.alias("month"), *[flag.alias(name) for name, flag in flags.items()])
        for month, flags in ((F.col("data_origem_arquivo"), own), (month_after, gone))
    ]
    counted = (
        rows.select(F.inline(F.array(*events)))
        .groupBy(F.col("month").alias("data_origem_arquivo"))
        .agg(*[F.count_if(name).alias(name) for name in own])
        .where(F.col("present") > 0)
    )
    by_month = Window.orderBy("data_origem_arquivo")  # a row for each month
    return (
        counted.withColumn("before", F.lag("data_origem_arquivo").over(by_month))
        .where(F.col("before") == F.add_months("data_origem_arquivo", -1))
        .select("data_origem_arquivo", "appeared", "vanished", "name_changed", "capital_changed", "size_changed")
    )


def company_versions(deduped: DataFrame) -> DataFrame:
    """One row per run of months with unchanged registered values, with the months it was seen in."""
    w = Window.partitionBy("cnpj").orderBy("data_origem_arquivo")
    values = F.struct(*COMPANY_VALUES)
    marked = deduped.select(
        "cnpj", "data_origem_arquivo", *COMPANY_VALUES, F.lag(values).over(w).alias("_prev"), values.alias("_cur")
    ).withColumn("_start", F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.col("_cur")))
    versioned = marked.withColumn("_version", F.sum(F.col("_start").cast("int")).over(w))
    versions = versioned.groupBy("cnpj", "_version").agg(
        F.min("data_origem_arquivo").alias("valid_from"),
        F.max("data_origem_arquivo").alias("last_seen"),
        F.array_sort(F.collect_list("data_origem_arquivo")).alias("months"),
        F.first(F.struct(*COMPANY_VALUES)).alias("v"),
    )
    wv = Window.partitionBy("cnpj").orderBy("valid_from")
    return versions.select(
        "cnpj",
        "valid_from",
        F.lead("valid_from").over(wv).alias("valid_to"),
        "last_seen",
        *[F.col(f"v.{c}").alias(c) for c in COMPANY_VALUES],
        "months",
    )


def company_history(deduped: DataFrame) -> DataFrame:
    """Versioned history: one row per run of months with unchanged registered values."""
    return company_versions(deduped).drop("months")


def extend_versions(versions: DataFrame, deduped_new: DataFrame) -> DataFrame:
    """All versions of the companies for which ``deduped_new`` holds months that ``versions`` lacks.

    A version's months give back the company's rows, so newer months, late
    ones and ones between known months all lead to what a full build gives.
    Months that are known already change nothing.
    """
    known = versions.select("cnpj", F.explode("months").alias("data_origem_arquivo"), *COMPANY_VALUES)
    keys = ["cnpj", "data_origem_arquivo"]
    fresh = reuse(deduped_new.select(*keys, *COMPANY_VALUES).join(known.select(*keys), keys, "left_anti"))
    touched = fresh.select("cnpj").distinct()
    return company_versions(known.join(touched, "cnpj", "left_semi").unionByName(fresh))


def partner_changes(partners: DataFrame) -> DataFrame:
    """Partners entering or leaving each company between consecutive months present."""
    d = (
        partners.where(F.col("cnpj").isNotNull() & F.col("data_origem_arquivo").isNotNull())
        .select("cnpj", "data_origem_arquivo", "documento_socio", "nome_socio")
        .distinct()
    )
    d = reuse(d)
    months = d.select("data_origem_arquivo").distinct()
    valid = months.join(months.select(F.add_months("data_origem_arquivo", 1).alias("data_origem_arquivo")), "data_origem_arquivo")
    cur = d.withColumn("in_cur", F.lit(True))
    prev = d.select(
        "cnpj",
        F.add_months("data_origem_arquivo", 1).alias("data_origem_arquivo"),
        "documento_socio",
        "nome_socio",
        F.lit(True).alias("in_prev"),
    )
    cond = [
        cur["cnpj"] == prev["cnpj"],
        cur["data_origem_arquivo"] == prev["data_origem_arquivo"],
        cur["documento_socio"].eqNullSafe(prev["documento_socio"]),
        cur["nome_socio"].eqNullSafe(prev["nome_socio"]),
    ]
    j = cur.alias("c").join(prev.alias("p"), cond, "full_outer").select(
        F.coalesce(F.col("c.cnpj"), F.col("p.cnpj")).alias("cnpj"),
        F.coalesce(F.col("c.data_origem_arquivo"), F.col("p.data_origem_arquivo")).alias("data_origem_arquivo"),
        F.when(F.col("c.in_cur").isNotNull(), F.col("c.documento_socio"))
        .otherwise(F.col("p.documento_socio"))
        .alias("documento_socio"),
        F.when(F.col("c.in_cur").isNotNull(), F.col("c.nome_socio")).otherwise(F.col("p.nome_socio")).alias("nome_socio"),
        F.when(F.col("p.in_prev").isNull(), F.lit("entered"))
        .when(F.col("c.in_cur").isNull(), F.lit("left"))
        .alias("change"),
    )
    return j.where(F.col("change").isNotNull()).join(valid, "data_origem_arquivo").select(
        "cnpj", "data_origem_arquivo", "documento_socio", "nome_socio", "change"
    )


MEMBERSHIP = ["cnpj", "documento_socio", "nome_socio", "codigo_qualificacao_socio"]


def partner_tenures(partners: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Unbroken periods in which a partner held a role in a company, with the months in each as ``seen``.

    ``before`` holds tenures built earlier.  Their months and those of
    ``partners`` count alike, so months can be added in any order and more
    than once.  A month in which no company has partner rows breaks nothing.
    """
    month = F.col("data_origem_arquivo")
    held = partners.where(F.col("cnpj").isNotNull() & month.isNotNull()).select(*MEMBERSHIP, "data_origem_arquivo")
    if before is not None:
        held = held.unionByName(before.select(*MEMBERSHIP, F.explode("seen").alias("data_origem_arquivo")))
    held = reuse(held.distinct())
    in_order = Window.orderBy("data_origem_arquivo")  # a row for each month
    months = held.select("data_origem_arquivo").distinct().select(
        "data_origem_arquivo", F.row_number().over(in_order).alias("n"), F.lead("data_origem_arquivo").over(in_order).alias("next")
    )
    # Within a run of neighbouring months, the month's number less the row's stays the same.
    run = F.col("n") - F.row_number().over(Window.partitionBy(*MEMBERSHIP).orderBy("data_origem_arquivo"))
    return (
        held.join(F.broadcast(months), "data_origem_arquivo")
        .withColumn("run", run)
        .groupBy(*MEMBERSHIP, "run")
        .agg(
            F.min("data_origem_arquivo").alias("valid_from"),
            F.max("data_origem_arquivo").alias("last_seen"),
            F.max(F.struct("data_origem_arquivo", "next"))["next"].alias("valid_to"),
            F.count(F.lit(1)).alias("months"),
            F.array_sort(F.collect_list("data_origem_arquivo")).alias("seen"),
        )
        .drop("run")
    )


def merge_current(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge snapshot rows into the current-state company table.

    The state per company is (values of its latest month, first month, last
    month).  Merging is a union followed by a per-key aggregate, which is
    order-insensitive and idempotent: re-merging a month, or a late older
    month, leaves the latest values in place and only widens first_seen.
    """
    rows = incoming.select(
        "cnpj",
        *COMPANY_VALUES,
        F.col("data_origem_arquivo").alias("first_seen"),
        F.col("data_origem_arquivo").alias("last_seen"),
    )
    if current is not None:
        rows = current.select("cnpj", *COMPANY_VALUES, "first_seen", "last_seen").unionByName(rows)
    merged = rows.groupBy("cnpj").agg(
        F.max_by(F.struct(*COMPANY_VALUES), F.col("last_seen")).alias("v"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return merged.select("cnpj", *[F.col(f"v.{c}").alias(c) for c in COMPANY_VALUES], "first_seen", "last_seen")
