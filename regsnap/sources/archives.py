"""ZIP archives as a Spark data source: the lines of their members as rows, without unpacking them to files.

After ``spark.dataSource.register(ZipArchives)``::

    spark.read.format("zip_archives").option("token", "EMPRECSV").load(folder)

Each archive below the folder is one partition, streamed by one task.
"""

from __future__ import annotations

import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

LINES_SCHEMA = "archive string, month string, member string, line_no bigint, line string"
MEMBERS_SCHEMA = "archive string, month string, member string, size bigint"
CHUNK_BYTES = 4 << 20
DAMAGED = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError)


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path.removeprefix("file:")


class ZipArchives(DataSource):
    """Options: ``path``; ``token`` reads only members whose names hold it; ``encoding`` (UTF-8);
    ``content``: ``lines``, or ``members`` for the lists of contents alone, which is quick."""

    @classmethod
    def name(cls) -> str:
        return "zip_archives"

    def schema(self) -> str:
        return MEMBERS_SCHEMA if self.options.get("content") == "members" else LINES_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return ZipReader(self.options)


class ZipReader(DataSourceReader):
    """Archives are named by their path below the folder, and the folder they lie in is their month."""

    def __init__(self, options: dict[str, str]):
        self.root = options["path"]
        self.token = options.get("token", "")
        self.encoding = options.get("encoding", "utf-8")
        self.members_only = options.get("content") == "members"

    def partitions(self) -> list[InputPartition]:
        fs, root = _file_system(self.root)
        found = fs.get_file_info(pafs.FileSelector(root, recursive=True))
        return [InputPartition(f.path) for f in found if f.is_file and f.path.lower().endswith(".zip")]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # an empty folder
            return
        fs, root = _file_system(self.root)
        archive = partition.value[len(root.rstrip("/")) + 1 :]
        month = archive.split("/")[-2] if "/" in archive else None
        try:
            with fs.open_input_file(partition.value) as raw, zipfile.ZipFile(raw) as zf:
                for info in zf.infolist():
                    unsafe = info.filename.startswith("/") or "\\" in info.filename or ".." in info.filename.split("/")
                    if info.is_dir() or unsafe or self.token not in info.filename:
                        continue
                    if self.members_only:
                        yield _batch([archive], month, info.filename, [info.file_size], MEMBERS_SCHEMA)
                    elif _intact(zf, info):
                        yield from self._lines(zf, info, archive, month)
        except (*DAMAGED, ValueError):  # pyarrow reports a seek before the start of a tiny file as ValueError
            if self.members_only:
                yield _batch([archive], month, None, [None], MEMBERS_SCHEMA)

    def _lines(self, zf: zipfile.ZipFile, info: zipfile.ZipInfo, archive: str, month: str | None) -> Iterator[pa.RecordBatch]:
        rest, line_no = b"", 1
        with zf.open(info) as source:
            while chunk := source.read(CHUNK_BYTES):
                body, end, tail = chunk.rpartition(b"\n")
                if not end:
                    rest += chunk
                    continue
                lines = (rest + body).decode(self.encoding, "replace").split("\n")
                yield _batch([archive] * len(lines), month, info.filename, range(line_no, line_no + len(lines)), LINES_SCHEMA, lines)
                rest, line_no = tail, line_no + len(lines)
        if rest:
            yield _batch([archive], month, info.filename, [line_no], LINES_SCHEMA, [rest.decode(self.encoding, "replace")])


def _intact(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> bool:
    """Whether a member can be read to its end and has its checksum, so that no half of it is loaded."""
    try:
        with zf.open(info) as source:
            while source.read(CHUNK_BYTES):
                pass
        return True
    except DAMAGED:
        return False


def _batch(archives: list[str], month: str | None, member: str | None, numbers, schema: str, *lines) -> pa.RecordBatch:
    size = len(archives)
    columns = [archives, [month] * size, [member] * size]
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, pa.string()) for c in columns), pa.array(numbers, pa.int64()), *(pa.array(x, pa.string()) for x in lines)],
        [c.split()[0] for c in schema.split(", ")],
    )


def read_archived_lines(spark: SparkSession, folder: str, token: str, encoding: str = "utf-8") -> DataFrame:
    """The lines of all archived files of a dataset, in the shape of landed lines, with their ``archive``.

    ``source_file`` is the name under which the member would land, so month
    and dataset are read from it as from landed files.
    """
    spark.dataSource.register(ZipArchives)
    lines = spark.read.format("zip_archives").options(token=token, encoding=encoding).load(folder)
    landed_name = F.concat("member", F.lit("_"), "month", F.lit(".csv"))
    return lines.select(
        "archive", landed_name.alias("source_file"), "line_no", F.lit(None).cast("timestamp").alias("landed_at"), "line"
    )


def archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """``(archive, month, member, size)`` of every safe member; a file that is no archive has one row without a member."""
    spark.dataSource.register(ZipArchives)
    return spark.read.format("zip_archives").option("content", "members").load(folder)
