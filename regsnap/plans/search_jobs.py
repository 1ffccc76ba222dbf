"""The name index of the registry: brought up to date with landed files, and searched."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.operators import name_search as N
from regsnap.operators import silver as S
from regsnap.plans import context as ctx
from regsnap.sources import tables as io

LANDINGS = "source_file string, landed_at timestamp"
NAMES = "field string, cnpj bigint, name string, last_month date, folded string, key bigint, bucket int"
PIECES = "piece string, key bigint, first string"
DEFAULT_TEXTS = ("COOPERATIVA DOS PRODUTORES", "participações", "GmbH")


def _read(spark: SparkSession, table: str, schema: str, versions: list[int]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*[f"{table}/v={v}" for v in versions])


def update_name_index(
    spark: SparkSession, folder: str, companies: DataFrame, establishments: DataFrame, partners: DataFrame
) -> None:
    """Add the names of landed lines to the index below ``folder``.

    Only files that landed since the last run are parsed, and only names that
    are new, or seen in a later month, are written.  A run writes its own
    folders and lists its files last; until then searches don't see it, and a
    run that stopped is repeated in its place.
    """
    done = io.complete_versions(spark, f"{folder}/landings")
    run = f"v={done[-1] + 1 if done else 0}"
    merged = _read(spark, f"{folder}/landings", LANDINGS, done).select(*(F.col(c).alias(f"_{c}") for c in ("source_file", "landed_at")))
    same = F.col("source_file").eqNullSafe(F.col("_source_file")) & F.col("landed_at").eqNullSafe(F.col("_landed_at"))
    lines = [df.join(merged, same, "left_anti") for df in (companies, establishments, partners)]
    landed = reduce(DataFrame.unionByName, [df.select("source_file", "landed_at") for df in lines]).distinct().checkpoint()
    if landed.isEmpty():
        return
    found = N.registry_names(
        S.parse_companies(lines[0], ctx.DEFAULT_AS_OF),
        S.parse_establishments(lines[1]),
        S.parse_partners(lines[2], ctx.DEFAULT_AS_OF),
    )
    known = _read(spark, f"{folder}/names", NAMES, done)
    seen = known.groupBy("field", "cnpj", "name").agg(F.max("last_month").alias("_month"), F.lit(True).alias("_seen"))
    news = F.col("_seen").isNull() | (F.col("last_month") > F.coalesce("_month", F.lit("0001-01-01").cast("date")))
    found = found.join(seen, ["field", "cnpj", "name"], "left").where(news).drop("_month", "_seen")
    found = found.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key")
    io.replace_table(found, f"{folder}/names/{run}", ["bucket"])
    written = _read(spark, f"{folder}/names", NAMES, [int(run[2:])]).select("key", "folded").distinct()
    pieces = N.name_pieces(written.join(known.select("folded").distinct(), "folded", "left_anti"))
    pieces = pieces.repartitionByRange("first", "piece", "key").sortWithinPartitions("first", "piece")
    io.replace_table(pieces, f"{folder}/pieces/{run}", ["first"])
    io.replace_table(landed, f"{folder}/landings/{run}")


def search_names(spark: SparkSession, folder: str, texts: tuple[str, ...]) -> DataFrame:
    """All names in the index below ``folder`` that contain one of ``texts``."""
    done = io.complete_versions(spark, f"{folder}/landings")
    return N.find_names(_read(spark, f"{folder}/pieces", PIECES, done), _read(spark, f"{folder}/names", NAMES, done), texts)


def search_registry(spark: SparkSession, tables_dir: str, texts: tuple[str, ...] = DEFAULT_TEXTS) -> DataFrame:
    """Companies by any part of their name, trade name or partners' names; the index is kept for later searches."""
    ctx.ensure_checkpoint_dir(spark)
    folder = f"{ctx.job_dir(spark, tables_dir, 'search_registry')}/name_index"
    lines = (ctx.company_lines, ctx.establishment_lines, ctx.partner_lines)
    update_name_index(spark, folder, *(read(spark, tables_dir) for read in lines))
    return search_names(spark, folder, texts)
