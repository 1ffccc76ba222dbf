"""Reading raw line tables and landed files; writing lake tables by path.

Lake tables are Parquet directories addressed by path so a job can be rerun
from any session: silver tables are partitioned by snapshot month and
replaced month by month (dynamic partition overwrite), gold tables are
replaced whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A raw ``*_lines`` table: one row per line of a landed file."""
    return read_table(spark, tables_dir, name).select(*[f.name for f in LINES_SCHEMA.fields])


def read_landed_text(spark: SparkSession, folder: str, token: str, encoding: str = "UTF-8") -> DataFrame:
    """Landed text files whose name contains ``token``, as a lines table.

    ``source_file`` and ``landed_at`` come from the file metadata.  Text files
    are read splittably, so a line's number within its file is not known and
    ``line_no`` is NULL; nothing downstream of silver depends on it.
    """
    reader = spark.read.option("pathGlobFilter", f"*{token}*").option("recursiveFileLookup", "true")
    if encoding.upper().replace("-", "") != "UTF8":
        # Non UTF-8 files go through the CSV reader's charset handling, one column per line.
        df = (
            reader.option("encoding", encoding)
            .option("sep", "\u0000")
            .option("quote", "\u0000")
            .schema("line string")
            .csv(folder)
        )
    else:
        df = reader.option("lineSep", "\n").text(folder).withColumnRenamed("value", "line")
    return df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("line"),
    )


def write_months(df: DataFrame, path: str, month_col: str = "data_origem_arquivo") -> None:
    """Replace exactly the months present in ``df`` inside a month-partitioned table.

    Months not present in ``df`` are left untouched, so a rerun for the same
    files replaces those months instead of appending them again.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(month_col)
        .parquet(path)
    )


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a whole table with ``df``."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_lake_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a lake table with its declared schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def complete_versions(spark: SparkSession, table: str) -> list[int]:
    """The numbers of the folders ``v=<number>`` of ``table`` whose writing came to its end."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def save_table(
    df: DataFrame,
    name: str,
    database: str = "registry",
    partition_by: list[str] | None = None,
    bucket_by: list[str] | None = None,
    buckets: int = 64,
    mode: str = "overwrite",
    fmt: str = "parquet",
) -> str:
    """Save ``df`` as a catalog table ``database.name``, creating the namespace if absent.

    Partitioned tables are written with dynamic partition overwrite, so a
    rerun replaces only the partitions present in ``df``.  ``bucket_by``
    hash-clusters each partition's files by those columns (sorted within a
    bucket), so later aggregations and joins on them over this table read
    co-located data instead of shuffling it.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{name}`"
    exists = spark.catalog.tableExists(f"{database}.{name}")
    if exists and partition_by and mode == "overwrite":
        # Replace only the partitions being written; the table keeps its layout.
        setting = "spark.sql.sources.partitionOverwriteMode"
        previous = spark.conf.get(setting)
        spark.conf.set(setting, "dynamic")
        try:
            # Inserting goes by position, and the table keeps its partition columns last.
            df.select(*spark.table(qualified).columns).write.insertInto(qualified, overwrite=True)
        finally:
            spark.conf.set(setting, previous)
        return qualified
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(buckets, *bucket_by).sortBy(*bucket_by)
    writer.saveAsTable(qualified)
    return qualified


def scan_table(spark: SparkSession, name: str, database: str = "registry") -> DataFrame:
    """A catalog table by qualified name."""
    return spark.table(f"`{database}`.`{name}`")
