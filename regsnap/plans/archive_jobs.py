"""Silver tables straight from the monthly ZIP archives."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap import layouts as L
from regsnap.operators import silver as S
from regsnap.plans import context as ctx
from regsnap.sources import tables as io
from regsnap.sources.archives import archive_members, read_archived_lines

REPORTED = ["archive", "status", "table_name", "rows", "companies", "capital"]


def load_from_archives(spark: SparkSession, archives: str, lake: str, as_of: str = ctx.DEFAULT_AS_OF) -> DataFrame:
    """Load both silver tables from the archives below a folder; damaged ones are reported and the rest loaded.

    Tables go below ``lake``; the months found are replaced whole, so a second
    run leaves the same tables.  Returns one row per archive: ``loaded``,
    ``bad_zip`` (no archive), ``bad_member`` (its file can't be read to the
    end, and nothing of it is loaded) or ``other`` (no company or partner
    file), with the rows, companies and capital that it gave.
    """
    ctx.ensure_checkpoint_dir(spark)
    loaded = []
    for token, parse, table in (
        (L.COMPANIES_TOKEN, S.parse_companies, L.SILVER_COMPANIES_TABLE),
        (L.PARTNERS_TOKEN, S.parse_partners, L.SILVER_PARTNERS_TABLE),
    ):
        # Typed once for the table and the report: an archive is read by one task, which takes its time.
        rows = parse(read_archived_lines(spark, archives, token), as_of, keep=("archive",)).checkpoint()
        io.write_months(rows.drop("archive"), f"{lake.rstrip('/')}/{table}")
        capital = F.sum("capital_social") if "capital_social" in rows.columns else F.lit(None)
        loaded.append(
            rows.groupBy("archive").agg(
                F.lit(table).alias("table_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct("cnpj").alias("companies"),
                capital.cast("decimal(25,2)").alias("capital"),
            )
        )
    members = archive_members(spark, archives).withColumn(
        "read", F.col("member").contains(L.COMPANIES_TOKEN) | F.col("member").contains(L.PARTNERS_TOKEN)
    )
    files = members.groupBy("archive").agg(
        F.count("member").alias("members"), F.coalesce(F.sum(F.when(F.col("read"), F.col("size"))), F.lit(-1)).alias("size")
    )
    status = (
        F.when(F.col("rows").isNotNull() | (F.col("size") == 0), "loaded")
        .when(F.col("members") == 0, "bad_zip")
        .when(F.col("size") < 0, "other")
        .otherwise("bad_member")
    )
    return (
        files.join(reduce(DataFrame.unionByName, loaded), "archive", "left")
        .withColumn("status", status)
        .withColumns({c: F.coalesce(c, F.lit(0)) for c in ("rows", "companies")})
        .select(*REPORTED)
    )
