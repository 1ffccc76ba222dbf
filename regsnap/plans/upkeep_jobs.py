"""The gold table kept up to date run by run, with the changes of each run for its consumers."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regsnap import layouts as L
from regsnap.functions import fields as fx
from regsnap.operators import gold_upkeep as U
from regsnap.operators import silver as S
from regsnap.operators.frames import reuse
from regsnap.plans import context as ctx
from regsnap.sources import tables as io

FACTS_SCHEMA = T.StructType(
    [
        T.StructField("cnpj", T.LongType()),
        T.StructField("cod_porte", T.IntegerType()),
        T.StructField("partners", T.LongType()),
        T.StructField("any_foreign", T.BooleanType()),
        T.StructField(U.MONTH, T.DateType()),
    ]
)
RUN_DATE = T.StructField("run_date", T.DateType())
CHANGES_SCHEMA = T.StructType(
    [RUN_DATE, L.GOLD_SCHEMA["cnpj"], T.StructField("change", T.StringType()), *(L.GOLD_SCHEMA[c] for c in U.VALUES)]
)
GOLD_VERSIONS_SCHEMA = T.StructType([*L.GOLD_SCHEMA.fields, RUN_DATE])
MONTH_ENDS = ("2024-08-31", "2024-09-30", "2024-10-31", "2024-11-30", "2024-12-31", "2025-01-31")


def _table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table that may not be there yet."""
    return io.read_lake_table(spark, path, schema) if io.path_exists(spark, path) else spark.createDataFrame([], schema)


def _midnight(day: Column) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400)


def _landed(lines: DataFrame, first: dt.date, until: str) -> DataFrame:
    """Lines that landed from one day to another (UTC).

    The landing times are compared as they are stored, so that readers can
    skip files and row groups that landed before or after.
    """
    landed, last = F.col("landed_at"), F.lit(until).cast("date")
    return lines.where((landed >= _midnight(F.lit(first))) & (landed < _midnight(F.date_add(last, 1))))


def landing_days(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """The days (UTC) on which lines of each snapshot month landed: ``(month, day)``."""
    files = [lines.select("source_file", fx.utc_date("landed_at").alias("day")) for lines in (companies, partners)]
    by_file = files[0].union(files[1]).distinct()
    return by_file.select(fx.file_month("source_file").alias("month"), "day").distinct()


def _in_months(months: list[dt.date]) -> Column:
    return fx.file_month("source_file").isin(*months)


def update_gold(
    spark: SparkSession, companies: DataFrame, partners: DataFrame, folder: str, run_date: str, days: DataFrame | None = None
) -> list[dt.date]:
    """Bring the gold table below ``folder`` up to a date, and write what changed.

    ``companies`` and ``partners`` are landed lines.  Only the months of lines
    that landed since the last run are counted again, late ones included; the
    months counted are returned.  ``facts`` is replaced by month, and each run
    has its own partition ``run_date`` of ``changes`` and ``gold``, written in
    this order.  A run that stopped, or that is repeated, starts from the run
    before it and ends in the same tables.  ``days`` are the ``landing_days``
    of the lines, for callers that update more than once from the same lines.
    """
    runs = _table(spark, f"{folder}/gold", GOLD_VERSIONS_SCHEMA)
    until = F.lit(run_date).cast("date")
    last = runs.where(F.col("run_date") < until).agg(F.max("run_date")).first()[0]
    days = landing_days(companies, partners) if days is None else days
    by_month = days.where(F.col("month").isNotNull() & (F.col("day") <= until)).groupBy("month")
    landed = by_month.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    touched = (landed if last is None else landed.where(F.col("last_day") > F.lit(last))).collect()
    months = sorted(r.month for r in touched)
    if months:
        first = min(r.first_day for r in touched)
        sizes, members = (_landed(lines, first, run_date).where(_in_months(months)) for lines in (companies, partners))
        io.write_months(
            U.company_facts(S.parse_companies(sizes, run_date), S.parse_partners(members, run_date)), f"{folder}/facts"
        )
    stamp = until.alias("run_date")
    gold = U.gold_from_facts(_table(spark, f"{folder}/facts", FACTS_SCHEMA), run_date)
    changes = U.changed_companies(runs.where(F.col("run_date").eqNullSafe(F.lit(last))), gold)
    io.write_months(changes.select(stamp, "*"), f"{folder}/changes", "run_date")
    io.write_months(gold.select("*", stamp), f"{folder}/gold", "run_date")
    return months


def gold_changes(spark: SparkSession, tables_dir: str, run_dates: tuple[str, ...] = MONTH_ENDS) -> DataFrame:
    """Gold kept up to date at each run date over what had landed by then; returns the changes of all runs.

    Starts from an empty gold table.
    """
    folder = f"{ctx.job_dir(spark, tables_dir, 'gold_changes')}/run-{uuid.uuid4().hex[:12]}"
    companies, partners = ctx.company_lines(spark, tables_dir), ctx.partner_lines(spark, tables_dir)
    days = reuse(landing_days(companies, partners))
    for run_date in run_dates:
        update_gold(spark, companies, partners, folder, run_date, days)
    return io.read_lake_table(spark, f"{folder}/changes", CHANGES_SCHEMA)
