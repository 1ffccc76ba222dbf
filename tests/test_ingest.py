"""Archive ingestion: manifests, downloads with every outcome, unpacking, copying, reports."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import urllib.error
import zipfile

from pyspark.sql import functions as F

from regsnap.operators import ingest as I


def make_zip(path: str, members: dict[str, str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, body in members.items():
            zf.writestr(name, body)
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())


class FakeOpener:
    """Stands in for an HTTP client: a status code in the URL path raises that HTTP error,
    'down' raises a transport error, anything else is opened as a local file URL."""

    def __call__(self, url):
        import urllib.request

        for code in (400, 401, 403, 404, 500):
            if f"/status{code}/" in url:
                raise urllib.error.HTTPError(url, code, "made-up error", {}, None)
        if "/down/" in url:
            raise urllib.error.URLError("connection refused")
        return urllib.request.urlopen(url)


def test_manifest_months_and_reversed_range(spark):
    m = I.snapshot_manifest(spark, "2024-11", "2025-01", "https://site/snapshots", ["Empresas", "Socios"], [1])
    rows = sorted((r.month, r.archive, r.url) for r in m.collect())
    assert len(rows) == 6
    assert rows[0] == ("2024-11", "Empresas1", "https://site/snapshots/2024-11/Empresas1.zip")
    assert {r[0] for r in rows} == {"2024-11", "2024-12", "2025-01"}
    assert I.snapshot_manifest(spark, "2025-02", "2025-01", "https://site").count() == 0


def test_fetch_outcomes(spark):
    root = tempfile.mkdtemp(prefix="fetch-", dir="/tmp")
    site = os.path.join(root, "site")
    make_zip(os.path.join(site, "2025-01", "Empresas1.zip"), {"file1.txt": "a\nb\n"})
    os.makedirs(os.path.join(site, "2025-02"))
    with open(os.path.join(site, "2025-02", "Empresas1.zip"), "w") as fh:
        fh.write("<html>not a zip</html>")
    urls = [
        ("2025-01", "Empresas1", f"file://{site}/2025-01/Empresas1.zip", "ok"),
        ("2025-02", "Empresas1", f"file://{site}/2025-02/Empresas1.zip", "bad_zip"),
        ("2025-03", "Empresas1", f"file://{site}/2025-03/Empresas1.zip", "not_found"),
        ("2025-04", "Empresas1", "http://x/status404/Empresas1.zip", "not_found"),
        ("2025-05", "Empresas1", "http://x/status400/Empresas1.zip", "bad_request"),
        ("2025-06", "Empresas1", "http://x/status401/Empresas1.zip", "unauthorized"),
        ("2025-07", "Empresas1", "http://x/status403/Empresas1.zip", "forbidden"),
        ("2025-08", "Empresas1", "http://x/status500/Empresas1.zip", "http_error"),
        ("2025-09", "Empresas1", "http://x/down/Empresas1.zip", "download_error"),
    ]
    manifest = spark.createDataFrame([u[:3] for u in urls], "month string, archive string, url string")
    out = {r.month: r for r in I.fetch_archives(manifest, os.path.join(root, "dl"), opener=FakeOpener()).collect()}
    assert {m: out[m].status for m in out} == {u[0]: u[3] for u in urls}
    assert out["2025-09"].error and "connection refused" in out["2025-09"].error
    assert os.path.exists(out["2025-01"].path)
    # No partial or rejected download keeps a final name.
    leftovers = [f for _, _, fs in os.walk(os.path.join(root, "dl")) for f in fs]
    assert leftovers == ["Empresas1.zip"]


def test_extract_lands_tagged_members_and_refuses_escapes(spark):
    root = tempfile.mkdtemp(prefix="extract-", dir="/tmp")
    archive = os.path.join(root, "a", "2025-01", "Empresas1.zip")
    make_zip(archive, {"file1.txt": "l1\nl2\nl3", "../escape.txt": "x\n", "sub/../../up.txt": "y\n"})
    bad = os.path.join(root, "a", "2025-01", "Broken.zip")
    with open(bad, "w") as fh:
        fh.write("nope")
    landing = os.path.join(root, "landing")
    archives = spark.createDataFrame([(archive, "2025-01"), (bad, "2025-01")], "path string, month string")
    out = I.extract_archives(archives, landing).collect()
    ok = [r for r in out if r.status == "ok"]
    assert [(r.file_name, r.lines, r.bytes) for r in ok] == [("file1.txt_2025-01.csv", 3, 8)]
    assert sorted(r.member for r in out if r.status == "unsafe_name") == ["../escape.txt", "sub/../../up.txt"]
    assert [r.status for r in out if r.archive == bad] == ["bad_zip"]
    assert os.listdir(landing) == ["file1.txt_2025-01.csv"]
    assert not os.path.exists(os.path.join(root, "escape.txt"))


def test_copy_skips_names_already_present(spark):
    root = tempfile.mkdtemp(prefix="copy-", dir="/tmp")
    src, dst = os.path.join(root, "src"), os.path.join(root, "dst")
    os.makedirs(src)
    os.makedirs(dst)
    for name in ["a.csv", "b.csv"]:
        with open(os.path.join(src, name), "w") as fh:
            fh.write(name)
    with open(os.path.join(dst, "a.csv"), "w") as fh:
        fh.write("older copy")
    plan = spark.createDataFrame([("a.csv",), ("b.csv",), ("c.csv",)], "file_name string")
    first = {r.file_name: r.status for r in I.copy_files(plan, src, dst).collect()}
    assert first == {"a.csv": "skipped", "b.csv": "copied", "c.csv": "missing_source"}
    again = {r.file_name: r.status for r in I.copy_files(plan, src, dst).collect()}
    assert again == {"a.csv": "skipped", "b.csv": "skipped", "c.csv": "missing_source"}
    assert open(os.path.join(dst, "a.csv")).read() == "older copy"


def attempts(spark, rows):
    return spark.createDataFrame(
        rows,
        "attempt_id bigint, requested_at timestamp, url string, http_status int, content_type string, "
        "content_length bigint, error string, members array<struct<name:string,size:bigint>>",
    )


def test_attempt_classification_and_plans(spark):
    t = dt.datetime
    base = "https://site/snapshots"
    # Made-up download log covering every status and a re-fetched archive.
    rows = [
        (1, t(2025, 1, 10), f"{base}/2025-01/Empresas0.zip", 200, "application/zip", 10, None, [("E0", 100)]),
        (2, t(2025, 1, 12), f"{base}/2025-01/Empresas0.zip", 200, "application/zip", 10, None, [("E0", 120)]),
        (3, t(2025, 1, 10), f"{base}/2025-01/Socios0.zip", 200, "text/html", 5, None, None),
        (4, t(2025, 1, 10), f"{base}/2025-02/Socios0.zip", 404, "text/html", 1, None, None),
        (5, t(2025, 1, 10), f"{base}/2025-01/Cnaes.zip", None, None, None, "timeout", None),
        (6, t(2025, 1, 11), f"{base}/2025-01/Socios1.zip", 200, "application/zip", 9, None, [("S1", 7), ("../x", 1)]),
        (7, t(2025, 1, 11), f"{base}/2025-01/Socios2.zip", 503, "text/html", 1, None, None),
    ]
    fetches = attempts(spark, rows)
    report = {(r.month, r.dataset, r.shard, r.status): r.attempts for r in I.ingest_report(fetches).collect()}
    assert report == {
        ("2025-01", "Empresas", 0, "ok"): 2,
        ("2025-01", "Socios", 0, "bad_zip"): 1,
        ("2025-02", "Socios", 0, "not_found"): 1,
        ("2025-01", "Cnaes", None, "download_error"): 1,
        ("2025-01", "Socios", 1, "ok"): 1,
        ("2025-01", "Socios", 2, "http_error"): 1,
    }
    tagged = {(r.attempt_id, r.member): (r.landed_name, r.safe) for r in I.tag_members(fetches).collect()}
    assert tagged[(6, "../x")] == ("../x_2025-01.csv", False)
    assert tagged[(2, "E0")] == ("E0_2025-01.csv", True)
    listing = spark.createDataFrame(
        [("shared/E0_2025-01.csv", "E0_2025-01.csv", 100, t(2025, 1, 13))],
        "path string, file_name string, size bigint, modified_at timestamp",
    )
    plan = {r.file_name: r.size for r in I.land_new_files(fetches, listing).collect()}
    assert plan == {"S1_2025-01.csv": 7}
    check = [(r.file_name, r.expected_size, r.copied_size, r.complete) for r in I.verify_copies(fetches, listing).collect()]
    assert check == [("E0_2025-01.csv", 120, 100, False)]
    missing = {r.url.rsplit("/", 2)[-2] + "/" + r.url.rsplit("/", 1)[-1]: (r.attempts, r.last_status)
               for r in I.missing_archives(fetches).collect()}
    assert missing == {
        "2025-01/Socios0.zip": (1, "bad_zip"),
        "2025-02/Socios0.zip": (1, "not_found"),
        "2025-01/Cnaes.zip": (1, "download_error"),
        "2025-01/Socios2.zip": (1, "http_error"),
    }


def test_late_files(spark):
    t = dt.datetime
    lines = spark.createDataFrame(
        [
            ("l/E.EMPRECSV_2024-07.csv", 1, t(2025, 1, 20, 23, 57), "x"),
            ("l/E.EMPRECSV_2024-07.csv", 2, t(2025, 1, 21, 0, 5), "x"),
            ("l/E.EMPRECSV_2025-01.csv", 1, t(2025, 1, 11), "x"),
            ("l/E.EMPRECSV.csv", 1, t(2025, 6, 1), "x"),
        ],
        "source_file string, line_no bigint, landed_at timestamp, line string",
    )
    out = [(r.source_file, r.lag_days, r.rows) for r in I.late_files(lines, 45).collect()]
    assert out == [("l/E.EMPRECSV_2024-07.csv", 203, 2)]
    assert I.late_files(lines.where(F.col("line_no") == 1), 10).count() == 1


def test_default_manifest_names_every_published_archive(spark):
    names = [r.archive for r in I.snapshot_manifest(spark, "2025-01", "2025-01", "https://site").collect()]
    assert len(names) == len(set(names)) == 33
    assert {"Empresas0", "Empresas9", "Socios9", "Estabelecimentos9", "Cnaes"} <= set(names)


def test_listed_archives_keep_every_shard_of_the_range(spark):
    urls = ["x/2025-01/Empresas0.zip", "x/2025-01/Empresas1.zip", "x/2025-01/Empresas1.zip", "x/2024-01/Cnaes.zip"]
    fetches = spark.createDataFrame([(u,) for u in urls], "url string")
    found = I.listed_archives(fetches, "2024-07", "2025-01", "https://site/").collect()
    assert sorted(r.url for r in found) == ["https://site/2025-01/Empresas0.zip", "https://site/2025-01/Empresas1.zip"]


class ShortBody(io.BytesIO):
    """A made-up response whose body ends before its stated length."""

    status = 200
    headers = {"Content-Length": "1000"}


def test_body_that_ends_early_is_an_error_and_leaves_no_file(spark):
    root = tempfile.mkdtemp(prefix="short-", dir="/tmp")
    manifest = spark.createDataFrame([("2025-01", "Socios0", "http://site/a.zip")], "month string, archive string, url string")
    (row,) = I.fetch_archives(manifest, root, 1, opener=lambda url: ShortBody(b"PK12")).collect()
    assert row.status == "download_error" and "4 of 1000" in row.error
    assert [f for _, _, files in os.walk(root) for f in files] == []


def test_damaged_member_and_missing_archive_do_not_stop_the_others(spark):
    root = tempfile.mkdtemp(prefix="damage-", dir="/tmp")
    archive = os.path.join(root, "a.zip")
    make_zip(archive, {"one.txt": "first\n", "two.txt": "second\n"})
    body = open(archive, "rb").read().replace(b"second", b"sacond")  # deliberately corrupted: its checksum fails
    with open(archive, "wb") as fh:
        fh.write(body)
    archives = spark.createDataFrame([(archive, "2025-01"), (root + "/none.zip", "2025-01")], "path string, month string")
    out = I.extract_archives(archives, f"{root}/landing").collect()
    assert sorted((r.member or "", r.status) for r in out) == [("", "not_found"), ("one.txt", "ok"), ("two.txt", "bad_member")]
    assert os.listdir(f"{root}/landing") == ["one.txt_2025-01.csv"]
