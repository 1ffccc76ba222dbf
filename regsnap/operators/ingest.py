"""Archive ingestion: manifests, download outcomes, member names, landing plans.

The reporting operators are plain DataFrame expressions over the download
log and the shared-folder listing.  The file-moving operators (download,
unzip, copy) run on executors through ``mapInPandas``: each task handles
its own archives or files, streams bytes in chunks between shared storage
paths, writes under a temporary name and renames when complete, and
returns one status row per item.  No payload passes through the driver.
"""

from __future__ import annotations

import hashlib
import http.client
import os
import time
import urllib.error
import urllib.request
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regsnap.functions import fields as fx

# Status labels of a download attempt, by HTTP status.
HTTP_STATUS_LABELS = {404: "not_found", 400: "bad_request", 401: "unauthorized", 403: "forbidden"}

# Archive names per dataset in the published snapshot folders.
#: What the registry publishes each month: the large datasets in ten shards, the code lists whole.
SHARDED_ARCHIVES = ["Empresas", "Socios", "Estabelecimentos"]
WHOLE_ARCHIVES = ["Cnaes", "Naturezas", "Qualificacoes"]
SHARDS = range(10)
#: Seconds without data after which a download counts as failed.
DOWNLOAD_TIMEOUT = 60


def attempt_status(http_status: Column, members: Column) -> Column:
    """Outcome of one download attempt."""
    s = F.when(http_status.isNull(), F.lit("download_error"))
    s = s.when((http_status == 200) & members.isNotNull(), F.lit("ok"))
    s = s.when(http_status == 200, F.lit("bad_zip"))
    for code, label in HTTP_STATUS_LABELS.items():
        s = s.when(http_status == code, F.lit(label))
    return s.otherwise(F.lit("http_error"))


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """(month, dataset, shard) from ``.../<month>/<Dataset><shard>.zip``."""
    file_name = F.substring_index(url, "/", -1)
    month = F.substring_index(F.substring_index(url, "/", -2), "/", 1)
    stem = F.regexp_replace(file_name, r"\.zip$", "")
    dataset = F.regexp_replace(stem, r"[0-9]+$", "")
    digits = F.regexp_extract(stem, r"([0-9]+)$", 1)
    shard = F.when(digits != "", digits.try_cast("int"))
    return month, dataset, shard


def classify_attempts(fetches: DataFrame) -> DataFrame:
    month, dataset, shard = url_parts(F.col("url"))
    return fetches.select(
        "attempt_id",
        "requested_at",
        "url",
        month.alias("month"),
        dataset.alias("dataset"),
        shard.alias("shard"),
        attempt_status(F.col("http_status"), F.col("members")).alias("status"),
        "members",
    )


def ingest_report(fetches: DataFrame) -> DataFrame:
    """Attempts per month, dataset, shard and outcome."""
    return (
        classify_attempts(fetches)
        .groupBy("month", "dataset", "shard", "status")
        .agg(F.count(F.lit(1)).alias("attempts"))
    )


def is_safe_member(name: Column) -> Column:
    """False for absolute names, backslashes or a '..' path segment."""
    return ~(
        name.startswith("/")
        | name.contains("\\")
        | name.rlike(r"(^|/)\.\.(/|$)")
    )


def tag_members(fetches: DataFrame) -> DataFrame:
    """One row per attempt and listed member: landed name and whether the name is safe."""
    month = F.substring_index(F.substring_index(F.col("url"), "/", -2), "/", 1)
    exploded = fetches.where(F.col("members").isNotNull()).select(
        "attempt_id", month.alias("month"), F.explode("members").alias("m")
    )
    member = F.col("m.name")
    return exploded.select(
        "attempt_id",
        "month",
        member.alias("member"),
        F.concat(member, F.lit("_"), F.col("month"), F.lit(".csv")).alias("landed_name"),
        F.col("m.size").alias("size"),
        is_safe_member(member).alias("safe"),
    )


def landed_files(fetches: DataFrame) -> DataFrame:
    """Safe members of successful attempts, one row per landed name, sized by the latest attempt."""
    ok = classify_attempts(fetches).where(F.col("status") == "ok").select("attempt_id", "requested_at", "url", "members")
    tagged = tag_members(ok).where("safe").join(ok.select("attempt_id", "requested_at"), "attempt_id")
    return tagged.groupBy("landed_name").agg(
        F.max_by(F.col("size"), F.struct("requested_at", "attempt_id")).alias("size")
    )


def land_new_files(fetches: DataFrame, listing: DataFrame) -> DataFrame:
    """Landed files whose names the shared folder does not hold yet."""
    present = listing.select(F.col("file_name").alias("landed_name"))
    return landed_files(fetches).join(present, "landed_name", "left_anti").select(
        F.col("landed_name").alias("file_name"), "size"
    )


def verify_copies(fetches: DataFrame, listing: DataFrame) -> DataFrame:
    """Each copied file next to the size of the member it came from."""
    expected = landed_files(fetches).select(F.col("landed_name").alias("file_name"), F.col("size").alias("expected_size"))
    return listing.join(expected, "file_name").select(
        "path",
        "file_name",
        "expected_size",
        F.col("size").alias("copied_size"),
        (F.col("size") == F.col("expected_size")).alias("complete"),
    )


def missing_archives(fetches: DataFrame) -> DataFrame:
    """Archives never fetched successfully, with their latest attempt."""
    per_url = classify_attempts(fetches).groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bool_or(F.col("status") == "ok").alias("ever_ok"),
        F.max_by(F.struct("status", "requested_at"), F.struct("requested_at", "attempt_id")).alias("last"),
    )
    return per_url.where(~F.col("ever_ok")).select(
        "url", "attempts", F.col("last.status").alias("last_status"), F.col("last.requested_at").alias("last_requested_at")
    )


def fetch_status(fetches: DataFrame) -> DataFrame:
    """Latest status per archive url, attempts and whether any attempt succeeded."""
    per_url = classify_attempts(fetches).groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bool_or(F.col("status") == "ok").alias("ever_ok"),
        F.max_by(F.struct("status", "requested_at"), F.struct("requested_at", "attempt_id")).alias("last"),
    )
    return per_url.select(
        "url",
        F.col("last.status").alias("status"),
        "attempts",
        "ever_ok",
        F.col("last.requested_at").alias("last_requested_at"),
    )


def delivery_status(fetches: DataFrame, listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Every archive's files on their way to the shared folder, and where each is stuck.

    ``lines`` holds the landed lines of all datasets; a line that landed twice
    counts once.  An archive without a usable file has one row without a name.
    """
    ok = attempt_status(F.col("http_status"), F.col("members")) == "ok"
    month, _, _ = url_parts(F.col("url"))
    name = F.col("member.name")
    files = (
        fetches.select("url", "requested_at", "attempt_id", ok.alias("ok"), month.alias("month"), F.explode_outer(F.when(ok, F.col("members"))).alias("member"))
        .withColumn("file_name", F.when(is_safe_member(name), F.concat(name, F.lit("_"), "month", F.lit(".csv"))))
        .groupBy("url", "file_name")
        .agg(
            F.bool_or("ok").alias("ok"),
            F.max(F.struct("requested_at", "attempt_id", "member.size"))["size"].alias("expected_size"),
        )
    )
    of_url = Window.partitionBy("url")  # the few files of one archive
    files = (
        files.withColumns({"fetched": F.bool_or("ok").over(of_url), "any_file": F.max("file_name").over(of_url)})
        .where(F.col("file_name").isNotNull() | F.col("any_file").isNull())
        .withColumn("expected_size", F.when(F.col("file_name").isNotNull(), F.col("expected_size")))
    )
    landed = (
        lines.groupBy("source_file", "line_no")
        .agg(F.max(F.octet_length("line")).alias("bytes"))
        .groupBy(fx.base_name("source_file").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("landed_lines"), F.sum(F.coalesce("bytes", F.lit(0)) + 1).alias("landed_bytes"))
    )
    copied = listing.groupBy("file_name").agg(F.max("size").alias("copied_size"))
    expected = F.col("expected_size")
    status = (
        F.when(~F.col("fetched"), "not_fetched")
        .when(F.col("file_name").isNull(), "no_file")
        .when(F.col("landed_lines") == 0, "not_landed")
        .when(~F.col("landed_bytes").eqNullSafe(expected) | expected.isNull(), "landed_differs")
        .when(F.col("copied_size").isNull(), "not_copied")
        .when(F.col("copied_size") != expected, "copy_differs")
        .otherwise("complete")
    )
    return (
        files.join(landed, "file_name", "left")
        .join(copied, "file_name", "left")
        .withColumns({c: F.coalesce(c, F.lit(0)) for c in ("landed_lines", "landed_bytes")})
        .select("url", "file_name", "expected_size", "landed_lines", "landed_bytes", "copied_size", status.alias("status"))
    )


def late_files(lines: DataFrame, max_lag_days: int = 45) -> DataFrame:
    """Landed files that arrived more than ``max_lag_days`` after their snapshot month."""
    per_file = lines.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows"))
    month = fx.file_month("source_file")
    return (
        per_file.select(
            "source_file",
            month.alias("snapshot_month"),
            "landed_at",
            F.datediff(fx.utc_date("landed_at"), month).alias("lag_days"),
            "rows",
        )
        .where(F.col("snapshot_month").isNotNull() & (F.col("lag_days") > max_lag_days))
    )


def snapshot_manifest(
    spark: SparkSession,
    start: str,
    end: str,
    base_url: str,
    archives: list[str] | None = None,
    shards: list[int] | None = None,
) -> DataFrame:
    """One row per month of ``[start, end]`` (``yyyy-MM``) and archive: the URL to fetch.

    By default these are all archives that the registry publishes; name
    datasets or shard numbers to fetch fewer.  A reversed range gives no rows.
    """
    names = [f"{a}{s}" for a in archives or SHARDED_ARCHIVES for s in (SHARDS if shards is None else shards)]
    names += WHOLE_ARCHIVES if archives is None else []
    first = F.to_date(F.lit(start + "-01"))
    last = F.to_date(F.lit(end + "-01"))
    months = spark.range(1).select(
        F.explode(
            F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).otherwise(
                F.array().cast("array<date>")
            )
        ).alias("m")
    )
    return months.select(
        F.date_format("m", "yyyy-MM").alias("month"),
        F.explode(F.array(*[F.lit(n) for n in names])).alias("archive"),
    ).select(
        "month",
        "archive",
        F.concat(F.lit(base_url.rstrip("/") + "/"), F.col("month"), F.lit("/"), F.col("archive"), F.lit(".zip")).alias(
            "url"
        ),
    )


def listed_archives(fetches: DataFrame, start: str, end: str, base_url: str) -> DataFrame:
    """Manifest of every archive that the download log names for months of ``[start, end]``."""
    month, name = (F.substring_index(F.substring_index("url", "/", i), "/", 1) for i in (-2, -1))
    return (
        fetches.select(month.alias("month"), F.regexp_replace(name, r"\.zip$", "").alias("archive"))
        .where(F.col("month").between(start, end))
        .distinct()
        .withColumn("url", F.concat_ws("/", F.lit(base_url.rstrip("/")), "month", F.concat("archive", F.lit(".zip"))))
    )


# --- executor-side file work -------------------------------------------------------------
#
# Task closures below reference only the standard library, pyarrow and their own
# variables, so tasks need nothing of this package importable.  Paths may be local
# paths or any URI pyarrow's file systems understand (file://, hdfs://, s3://, ...).

FETCH_SCHEMA = "month string, archive string, url string, path string, status string, http_status int, bytes bigint, error string"
EXTRACT_SCHEMA = "archive string, month string, member string, file_name string, status string, lines bigint, bytes bigint"
COPY_SCHEMA = "file_name string, status string, bytes bigint"
SYNC_SCHEMA = "file_name string, action string, bytes_sent bigint, size bigint, sha256 string"

_CHUNK = 1 << 20


def _filesystem_resolver():
    """A function mapping a local path or URI to (file system, path); defined per call so
    task closures carry it by value."""

    def resolve(root: str):
        from pyarrow import fs as pafs

        if "://" in root:
            return pafs.FileSystem.from_uri(root)
        if root.startswith("file:"):
            root = root[len("file:") :]
        return pafs.LocalFileSystem(), os.path.abspath(root)

    return resolve


def _fetch_partition(dest: str, opener=None, retries: int = 3, wait: float = 1.0):
    filesystem = _filesystem_resolver()
    open_url = opener or partial(urllib.request.urlopen, timeout=DOWNLOAD_TIMEOUT)

    def download(url, fs, tmp):
        """Write a body to ``tmp``; a cut connection goes on from the byte where it broke, if the server can."""
        tries, size, head, total, version, out = 0, 0, b"", None, None, None
        try:
            while True:
                try:
                    request = url
                    if size:
                        request = urllib.request.Request(url, headers={"Range": f"bytes={size}-"})
                        if version:  # a file that changed meanwhile comes whole
                            request.add_header("If-Range", version)
                    with open_url(request) as resp:
                        code = getattr(resp, "status", None) or 200
                        headers = getattr(resp, "headers", None) or {}
                        if out is None or code != 206:
                            if out is not None:
                                out.close()
                            out, size, head = fs.open_output_stream(tmp), 0, b""
                            length = headers.get("Content-Length")
                            total = None if length is None else int(length)
                            version = headers.get("ETag") or headers.get("Last-Modified")
                        while buf := resp.read(_CHUNK):
                            head = head or buf[:4]
                            out.write(buf)
                            size += len(buf)
                    if total is not None and size != total:
                        raise OSError(f"the body ended after {size} of {total} bytes")
                    return code if code != 206 else 200, size, head
                except (urllib.error.HTTPError, FileNotFoundError):
                    raise  # an answer, not a cut connection
                except (OSError, http.client.HTTPException) as exc:
                    if isinstance(getattr(exc, "reason", None), FileNotFoundError) or tries >= retries:
                        raise
                    time.sleep(wait * 2**tries)
                    tries += 1
        finally:
            if out is not None:
                out.close()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import posixpath

        from pyarrow import fs as pafs

        fs, root = filesystem(dest)
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                folder = posixpath.join(root, row.month)
                target = posixpath.join(folder, f"{row.archive}.zip")
                tmp = f"{target}.{uuid.uuid4().hex}.part"
                status, code, size, error = "ok", None, None, None
                try:
                    fs.create_dir(folder, recursive=True)
                    code, size, head = download(row.url, fs, tmp)
                    if head.startswith(b"PK"):
                        fs.move(tmp, target)
                    else:
                        fs.delete_file(tmp)
                        status = "bad_zip"
                except urllib.error.HTTPError as exc:
                    code = exc.code
                    status = HTTP_STATUS_LABELS.get(exc.code, "http_error")
                    error = str(exc)
                except urllib.error.URLError as exc:
                    missing = isinstance(exc.reason, FileNotFoundError)
                    status, error = ("not_found" if missing else "download_error"), str(exc)
                except FileNotFoundError as exc:
                    status, error = "not_found", str(exc)
                except Exception as exc:  # transport failures are reported, not raised
                    status, error = "download_error", f"{type(exc).__name__}: {exc}"
                if status != "ok" and fs.get_file_info(tmp).type != pafs.FileType.NotFound:
                    fs.delete_file(tmp)
                out.append((row.month, row.archive, row.url, target if status == "ok" else None, status, code, size, error))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in FETCH_SCHEMA.split(", ")])

    return run


def fetch_archives(
    manifest: DataFrame, dest: str, parallelism: int | None = None, opener=None, retries: int = 3, wait: float = 1.0
) -> DataFrame:
    """Download every archive of a manifest to ``dest/<month>/<archive>.zip``, in parallel.

    One status row per archive: ok, not_found, bad_request, unauthorized,
    forbidden, http_error, bad_zip or download_error.  Each task streams its
    archives to storage in chunks; a partial download never carries the
    final name.  A connection that breaks is opened again up to ``retries``
    times, after ``wait`` seconds and twice as long each time, and asks for the
    missing bytes only.
    """
    n = parallelism or manifest.sparkSession.sparkContext.defaultParallelism
    return manifest.select("month", "archive", "url").repartition(n, "url").mapInPandas(
        _fetch_partition(dest, opener, retries, wait), FETCH_SCHEMA
    )


def _extract_partition(dest: str):
    filesystem = _filesystem_resolver()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import posixpath

        fs, root = filesystem(dest)
        fs.create_dir(root, recursive=True)
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                src_fs, src_path = filesystem(row.path)
                try:
                    with src_fs.open_input_file(src_path) as raw, zipfile.ZipFile(raw) as zf:
                        for info in zf.infolist():
                            if info.is_dir():
                                continue
                            name = info.filename
                            landed = f"{name}_{row.month}.csv"
                            target = posixpath.normpath(posixpath.join(root, landed))
                            unsafe = (
                                name.startswith("/")
                                or "\\" in name
                                or ".." in name.split("/")
                                or not target.startswith(root.rstrip("/") + "/")
                            )
                            if unsafe:
                                out.append((row.path, row.month, name, landed, "unsafe_name", None, None))
                                continue
                            fs.create_dir(posixpath.dirname(target), recursive=True)
                            tmp = f"{target}.{uuid.uuid4().hex}.part"
                            lines = size = 0
                            last = b"\n"
                            try:
                                with zf.open(info) as src, fs.open_output_stream(tmp) as fh:
                                    while buf := src.read(_CHUNK):
                                        fh.write(buf)
                                        lines += buf.count(b"\n")
                                        size += len(buf)
                                        last = buf[-1:]
                            except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError):
                                # Damaged, encrypted or packed in an unknown way: the other members still land.
                                fs.delete_file(tmp)
                                out.append((row.path, row.month, name, landed, "bad_member", None, None))
                                continue
                            if size and last != b"\n":
                                lines += 1
                            fs.move(tmp, target)
                            out.append((row.path, row.month, name, landed, "ok", lines, size))
                except (zipfile.BadZipFile, ValueError):
                    # pyarrow reports a seek before the start of a tiny file as ValueError.
                    out.append((row.path, row.month, None, None, "bad_zip", None, None))
                except OSError as exc:
                    status = "not_found" if isinstance(exc, FileNotFoundError) else "read_error"
                    out.append((row.path, row.month, None, None, status, None, None))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in EXTRACT_SCHEMA.split(", ")])

    return run


def extract_archives(archives: DataFrame, dest: str, parallelism: int | None = None) -> DataFrame:
    """Unpack archives ``(path, month)`` into ``dest``, one landed file per safe member.

    Members land as ``<member>_<month>.csv``; a member whose name would leave
    the folder is refused and reported, and so is a damaged member or archive.  Archives are spread over tasks; each
    member is streamed to a temporary name and renamed when complete.
    """
    n = parallelism or archives.sparkSession.sparkContext.defaultParallelism
    return archives.select("path", "month").repartition(n, "path").mapInPandas(
        _extract_partition(dest), EXTRACT_SCHEMA
    ).withColumnRenamed("path", "archive")


def _copy_partition(source_dir: str, dest_dir: str):
    filesystem = _filesystem_resolver()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import posixpath

        from pyarrow import fs as pafs

        src_fs, src_root = filesystem(source_dir)
        dst_fs, dst_root = filesystem(dest_dir)
        dst_fs.create_dir(dst_root, recursive=True)
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                target = posixpath.join(dst_root, row.file_name)
                if dst_fs.get_file_info(target).type != pafs.FileType.NotFound:
                    out.append((row.file_name, "skipped", None))
                    continue
                src = posixpath.join(src_root, row.file_name)
                if src_fs.get_file_info(src).type == pafs.FileType.NotFound:
                    out.append((row.file_name, "missing_source", None))
                    continue
                tmp = f"{target}.{uuid.uuid4().hex}.part"
                size = 0
                with src_fs.open_input_stream(src) as fi, dst_fs.open_output_stream(tmp) as fo:
                    while True:
                        buf = fi.read(_CHUNK)
                        if not buf:
                            break
                        fo.write(buf)
                        size += len(buf)
                dst_fs.move(tmp, target)
                out.append((row.file_name, "copied", size))
            yield pd.DataFrame(out, columns=["file_name", "status", "bytes"])

    return run


def copy_files(plan: DataFrame, source_dir: str, dest_dir: str, parallelism: int | None = None) -> DataFrame:
    """Copy the planned files (``file_name``) from ``source_dir`` into ``dest_dir``.

    A name already present in the destination is skipped, so a rerun after a
    stop copies only what is still missing.
    """
    n = parallelism or plan.sparkSession.sparkContext.defaultParallelism
    return plan.select("file_name").repartition(n, "file_name").mapInPandas(
        _copy_partition(source_dir, dest_dir), COPY_SCHEMA
    )


def _sync_partition(source_dir: str, dest_dir: str):
    filesystem = _filesystem_resolver()

    def digest(stream):
        found = hashlib.sha256()
        while buf := stream.read(_CHUNK):
            found.update(buf)
        return found.hexdigest()

    def sync(src_fs, src, dst_fs, target):
        from pyarrow import fs as pafs

        there = dst_fs.get_file_info(target)
        size = src_fs.get_file_info(src).size
        with src_fs.open_input_stream(src) as own:
            wanted = digest(own)
        action, kept = "copied", 0
        if there.type != pafs.FileType.NotFound:
            action = "replaced"
            if there.size <= size:  # is the copy the beginning of the file, or all of it?
                with src_fs.open_input_stream(src) as own, dst_fs.open_input_stream(target) as copy:
                    while (buf := copy.read(_CHUNK)) and own.read(len(buf)) == buf:
                        kept += len(buf)
                if kept == there.size == size:
                    return "kept", 0, size, wanted
                action, kept = ("continued", kept) if kept == there.size else ("replaced", 0)
        tmp = f"{target}.{uuid.uuid4().hex}.part"
        try:
            with dst_fs.open_output_stream(tmp) as out:
                if kept:  # what is there already doesn't come from the source again
                    with dst_fs.open_input_stream(target) as copy:
                        while buf := copy.read(_CHUNK):
                            out.write(buf)
                with src_fs.open_input_file(src) as own:
                    own.seek(kept)
                    while buf := own.read(_CHUNK):
                        out.write(buf)
            with dst_fs.open_input_stream(tmp) as copy:
                found = digest(copy)
            if found != wanted:
                raise OSError(f"the copy of {src} differs from it")
            dst_fs.move(tmp, target)
        except BaseException:
            if dst_fs.get_file_info(tmp).type != pafs.FileType.NotFound:
                dst_fs.delete_file(tmp)
            raise
        return action, size - kept, size, found

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (src_fs, src_root), (dst_fs, dst_root) = filesystem(source_dir), filesystem(dest_dir)
        dst_fs.create_dir(dst_root, recursive=True)
        for pdf in batches:
            out = [(name, *sync(src_fs, f"{src_root}/{name}", dst_fs, f"{dst_root}/{name}")) for name in pdf["file_name"]]
            yield pd.DataFrame(out, columns=[c.split()[0] for c in SYNC_SCHEMA.split(", ")])

    return run


def sync_files(files: DataFrame, source_dir: str, dest_dir: str, parallelism: int | None = None) -> DataFrame:
    """Make ``dest_dir`` hold every file (``file_name``) of ``source_dir`` unchanged, by content and not by size alone.

    A missing file is ``copied``, a copy that is a shorter beginning of its
    file ``continued``, an equal one ``kept`` and any other ``replaced``.
    ``bytes_sent`` counts what was read from the source for it.  New content
    gets the final name only once its SHA-256 is that of the source, so a
    rerun after a stop sends only what is missing or damaged.
    """
    n = parallelism or files.sparkSession.sparkContext.defaultParallelism
    return files.select("file_name").repartition(n, "file_name").mapInPandas(
        _sync_partition(source_dir, dest_dir), SYNC_SCHEMA
    )
