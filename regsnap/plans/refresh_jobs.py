"""The monthly flow from landed text files to catalog tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap import layouts as L
from regsnap.operators import gold as G
from regsnap.operators import ingest as I
from regsnap.operators import silver as S
from regsnap.plans import context as ctx
from regsnap.sources import tables as io

MONTH = "data_origem_arquivo"


def refresh_from_files(
    spark: SparkSession, landing: str, shared: str, as_of: str = ctx.DEFAULT_AS_OF, database: str = "registry"
) -> DataFrame:
    """Copy landed files to the shared folder, load silver from there and rebuild gold, for one run date.

    Files whose names the shared folder holds are not copied again.  The two
    silver tables and the gold table are catalog tables of ``database``; months
    are replaced whole, so a rerun, also after a stop, ends in the same
    tables.  Returns rows and companies per table and month.
    """
    ctx.ensure_checkpoint_dir(spark)
    landed = spark.read.format("binaryFile").load(landing).select(F.element_at(F.split("path", "/"), -1).alias("file_name"))
    failed = I.copy_files(landed, landing, shared).checkpoint().where(~F.col("status").isin("copied", "skipped"))
    if names := [r.file_name for r in failed.limit(10).collect()]:
        raise OSError(f"files that could not be copied to {shared}: {', '.join(names)}")
    for token, parse, name in (
        (L.COMPANIES_TOKEN, S.parse_companies, L.SILVER_COMPANIES_TABLE),
        (L.PARTNERS_TOKEN, S.parse_partners, L.SILVER_PARTNERS_TABLE),
    ):
        io.save_table(parse(io.read_landed_text(spark, shared, token), as_of), name, database, [MONTH])
    companies, partners = (io.scan_table(spark, t, database) for t in (L.SILVER_COMPANIES_TABLE, L.SILVER_PARTNERS_TABLE))
    io.save_table(G.target_companies(companies, partners, as_of), L.GOLD_TABLE, database)
    counts = [
        io.scan_table(spark, name, database)
        .groupBy(F.lit(name).alias("table_name"), MONTH, "data_carga_dados")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("cnpj").alias("companies"))
        for name in (L.SILVER_COMPANIES_TABLE, L.SILVER_PARTNERS_TABLE, L.GOLD_TABLE)
    ]
    return reduce(DataFrame.unionByName, counts)
