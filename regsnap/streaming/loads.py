"""Incremental loads and running counts with Structured Streaming.

Sources are folders that files land in (Parquet files of raw lines or of
download attempts, or the raw text files themselves).  Progress lives in a
checkpoint folder, so a stopped query resumes where it stopped:

* Silver loads append through the file sink, whose commit log makes every
  micro-batch land exactly once even when a batch is retried.
* Partner counts and the readiness of months are running totals that
  batches add to (``RunningTotals``): a table holds them, and no streaming
  state grows with the months.
* The download status per archive is a stateful streaming aggregation in
  update mode.  Each micro-batch writes the changed keys' *absolute* values
  into a folder named by its batch id, replacing that folder, so replaying a
  batch after a failure rewrites the same rows.  The current result per key
  is its row from the highest batch id.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regsnap import layouts as L
from regsnap.functions import fields as fx
from regsnap.operators import ingest as I
from regsnap.operators import silver as S
from regsnap.operators.partner_reports import file_shard
from regsnap.sources import tables as io

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("url", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("content_length", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField(
            "members",
            T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("size", T.LongType())])),
        ),
    ]
)


def stream_lines(spark: SparkSession, folder: str, fmt: str = "parquet", token: str | None = None, max_files: int = 1) -> DataFrame:
    """Streaming lines table from a landing folder, a few files per micro-batch.

    ``fmt='parquet'`` reads files holding ``(source_file, line_no, landed_at,
    line)``; ``fmt='text'`` reads raw landed text files and takes the file
    name and modification time from the file metadata.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", str(max_files))
    if token:
        reader = reader.option("pathGlobFilter", f"*{token}*")
    if fmt == "text":
        return reader.text(folder).select(
            F.col("_metadata.file_path").alias("source_file"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("value").alias("line"),
        )
    return reader.schema(io.LINES_SCHEMA).parquet(folder)


def _run(writer, available_now: bool = True, spark: SparkSession | None = None, state_partitions: int | None = None):
    """Start a query; stateful ones fix their state-store partition count at first start.

    ``state_partitions`` (default: the cluster's cores) is applied through
    the session setting only while the query starts, since a started query
    keeps its own copy of the settings and its checkpoint records the count.
    """
    setting = "spark.sql.shuffle.partitions"
    previous = None
    if spark is not None:
        previous = spark.conf.get(setting)
        spark.conf.set(setting, str(state_partitions or spark.sparkContext.defaultParallelism))
    try:
        query = (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        if spark is not None:
            spark.conf.set(setting, previous)
    if available_now:
        query.awaitTermination()
    return query


def stream_silver(
    spark: SparkSession,
    source: DataFrame,
    kind: str,
    table: str,
    checkpoint: str,
    as_of: str,
    available_now: bool = True,
):
    """Append typed silver rows of newly landed files to ``table`` exactly once.

    ``kind`` is 'companies' or 'partners'.  Late files go to their own month
    partition because the month comes from each file's name.
    """
    parse = S.parse_companies if kind == "companies" else S.parse_partners
    writer = (
        parse(source, as_of)
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .partitionBy("data_origem_arquivo")
        .outputMode("append")
    )
    return _run(writer, available_now)


def read_silver(spark: SparkSession, table: str, kind: str) -> DataFrame:
    schema = L.SILVER_COMPANIES_SCHEMA if kind == "companies" else L.SILVER_PARTNERS_SCHEMA
    return io.read_lake_table(spark, table, schema)


def _batch_log_writer(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return write


def _latest_per_key(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


@dataclass(frozen=True)
class RunningTotals:
    """Totals per key that micro-batches add to, kept in a table instead of streaming state.

    Every batch writes its own totals to a folder named by its id, so a batch
    that is replayed after a failure replaces itself.  After every
    ``compact_every`` batches all totals so far are written together, and
    readers take the last of these and the batches since.  Older folders are
    not read again, and storage rules may expire them.  ``merge`` tells how the
    totals of two batches become one, such as ``{"rows": F.sum}``; late rows add
    to their key whenever they come.
    """

    table: str
    keys: tuple[str, ...]
    merge: dict[str, Callable[[str], Column]]
    compact_every: int = 20

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[how(name).alias(name) for name, how in self.merge.items()])

    def _until(self, spark: SparkSession, batch_id: int | None) -> DataFrame:
        """Totals of all batches, or of those up to ``batch_id``."""
        whole, parts = (io.complete_versions(spark, f"{self.table}/{x}") for x in ("compacted", "batches"))
        if batch_id is not None:
            whole, parts = [v for v in whole if v < batch_id], [v for v in parts if v <= batch_id]
        after = whole[-1] if whole else -1
        folders = [f"{self.table}/compacted/v={v}" for v in whole[-1:]]
        folders += [f"{self.table}/batches/v={v}" for v in parts if v > after]
        return self._merged(spark.read.parquet(*folders).drop("v"))

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Add a micro-batch, whose rows hold the keys and each one's share of the totals."""
        io.replace_table(self._merged(batch), f"{self.table}/batches/v={batch_id}")
        if (batch_id + 1) % self.compact_every == 0:
            io.replace_table(self._until(batch.sparkSession, batch_id), f"{self.table}/compacted/v={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        return self._until(spark, None)


def partner_totals(table: str) -> RunningTotals:
    """Partner rows per (company, month, name), so that no row holds all names of a company with very many partners."""
    return RunningTotals(table, ("cnpj", "data_origem_arquivo", "nome_socio"), {"rows": F.sum})


def stream_partner_counts(
    spark: SparkSession, source: DataFrame, table: str, checkpoint: str, as_of: str, available_now: bool = True
):
    """Running partner rows and distinct named partners per company and month; ``read_partner_counts`` reads them."""
    partners = S.parse_partners(source, as_of).where(
        F.col("cnpj").isNotNull() & F.col("data_origem_arquivo").isNotNull()
    )
    rows = partners.select("cnpj", "data_origem_arquivo", "nome_socio", F.lit(1).cast("bigint").alias("rows"))
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(partner_totals(table).add)
    return _run(writer, available_now)


def read_partner_counts(spark: SparkSession, table: str) -> DataFrame:
    return partner_totals(table).read(spark).groupBy("cnpj", "data_origem_arquivo").agg(
        F.sum("rows").alias("partner_rows"), F.count("nome_socio").alias("named_partners")
    )


def landing_totals(table: str) -> RunningTotals:
    """When the company and the partner file of each month and shard landed first, and when any file landed last."""
    first = {f"{kind}_landed_at": F.min for kind in ("companies", "partners")}
    return RunningTotals(table, ("data_origem_arquivo", "shard"), first | {"latest": F.max})


def stream_month_readiness(
    spark: SparkSession, companies: DataFrame, partners: DataFrame, table: str, checkpoint: str, available_now: bool = True
):
    """Follow landing company and partner files by month and shard; ``read_month_readiness`` tells where each stands."""

    def landings(lines: DataFrame, kind: str) -> DataFrame:
        seen = {k: F.when(F.lit(k == kind), F.col("landed_at")) for k in ("companies", "partners")}
        return lines.select(
            fx.file_month("source_file").alias("data_origem_arquivo"),
            file_shard().alias("shard"),
            *[at.alias(f"{k}_landed_at") for k, at in seen.items()],
            F.col("landed_at").alias("latest"),
        )

    both = landings(companies, "companies").unionByName(landings(partners, "partners"))
    writer = both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(landing_totals(table).add)
    return _run(writer, available_now)


def read_month_readiness(spark: SparkSession, table: str, max_wait_days: int = 30) -> DataFrame:
    """Each month and shard with a landed file, and whether its company and partner files are both there.

    ``status`` is ``ready`` or, if one came more than ``max_wait_days`` after the
    other, ``late``.  While one is missing it is ``waiting``, and ``overdue`` once
    any file landed more than that after the other one.
    """
    totals = landing_totals(table).read(spark)
    latest = totals.agg(F.max("latest")).first()[0]
    first, second = F.col("companies_landed_at"), F.col("partners_landed_at")
    both = first.isNotNull() & second.isNotNull()
    until = F.when(both, F.greatest(first, second)).otherwise(F.lit(latest).cast("timestamp"))
    too_long = F.unix_micros(until) - F.unix_micros(F.least(first, second)) > max_wait_days * 86_400_000_000
    status = F.when(both, F.when(too_long, "late").otherwise("ready")).otherwise(F.when(too_long, "overdue").otherwise("waiting"))
    return totals.where(F.col("data_origem_arquivo").isNotNull() & F.col("shard").isNotNull()).select(
        "data_origem_arquivo",
        "shard",
        "companies_landed_at",
        "partners_landed_at",
        F.when(both, F.greatest(first, second)).alias("ready_at"),
        status.alias("status"),
    )


def stream_fetch_status(
    spark: SparkSession,
    source: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int | None = None,
):
    """Latest download status per archive url, kept up to date as attempts are logged."""
    classified = I.classify_attempts(source)
    status = classified.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bool_or(F.col("status") == "ok").alias("ever_ok"),
        F.max_by(F.struct("status", "requested_at"), F.struct("requested_at", "attempt_id")).alias("last"),
    )
    writer = (
        status.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_log_writer(table))
    )
    return _run(writer, available_now, spark, state_partitions)


def read_fetch_status(spark: SparkSession, table: str) -> DataFrame:
    log = spark.read.parquet(table)
    latest = _latest_per_key(log, ["url"], ["attempts", "ever_ok", "last"])
    return latest.select(
        "url",
        F.col("last.status").alias("status"),
        "attempts",
        "ever_ok",
        F.col("last.requested_at").alias("last_requested_at"),
    )


def fetch_stream(spark: SparkSession, folder: str, max_files: int = 1) -> DataFrame:
    """Streaming download log from a folder of Parquet files of attempts."""
    return spark.readStream.option("maxFilesPerTrigger", str(max_files)).schema(FETCH_SCHEMA).parquet(folder)
