"""Silver tables from ZIP archives, resumed downloads and synchronised folders, on small made-up files."""

from __future__ import annotations

import hashlib
import io
import os
import tempfile
import zipfile

import pytest

from regsnap import layouts as L
from regsnap.operators import ingest as I
from regsnap.plans import archive_jobs
from regsnap.sources import archives as A
from regsnap.sources import tables

COMPANIES = '"00000001";" ACME";"2062";"05";"1000,50";"03";""\n"00000002";"B ""C"" É";"2062";"05";"7,00";"01";""\n'
PARTNERS = '"00000001";"2";"ANA";"***111111**";"49";"20200101";"";"";"";"4"\n'


def folder(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def write_zip(path: str, **members: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_STORED) as zf:
        for name, body in members.items():
            zf.writestr(name, body)
        zf.writestr("../escape.txt", "outside\n")


@pytest.fixture
def archives() -> str:
    root = folder("archives-")
    write_zip(f"{root}/2024-12/c.zip", **{"K.EMPRECSV": COMPANIES})
    write_zip(f"{root}/2025-01/c.zip", **{"K.EMPRECSV": COMPANIES[:-1]})
    write_zip(f"{root}/2025-01/p.zip", **{"K.SOCIOCSV": PARTNERS * 3})
    write_zip(f"{root}/2025-01/codes.zip", **{"F.CNAECSV": '"1";"x"\n'})
    write_zip(f"{root}/2025-01/cut.zip", **{"Z.EMPRECSV": COMPANIES * 9})
    with open(f"{root}/2025-01/cut.zip", "r+b") as damaged:
        damaged.seek(300)
        damaged.write(b"#")
    with open(f"{root}/2025-01/error.zip", "w") as page:
        page.write("<html>")
    return root


def test_silver_from_archives_carries_on_past_damage(spark, archives):
    lake = folder("archive-lake-")
    for _ in range(2):
        report = {tuple(r) for r in archive_jobs.load_from_archives(spark, archives, lake).collect()}
        silver = tables.read_lake_table(spark, f"{lake}/{L.SILVER_COMPANIES_TABLE}", L.SILVER_COMPANIES_SCHEMA).collect()
        partners = tables.read_lake_table(spark, f"{lake}/{L.SILVER_PARTNERS_TABLE}", L.SILVER_PARTNERS_SCHEMA)
        assert {(a, s, t, r, c, str(x)) for a, s, t, r, c, x in report} == {
            ("2024-12/c.zip", "loaded", "tbl_slv_empresas", 2, 2, "1007.50"),
            ("2025-01/c.zip", "loaded", "tbl_slv_empresas", 2, 2, "1007.50"),
            ("2025-01/p.zip", "loaded", "tbl_slv_socios", 3, 1, "None"),
            ("2025-01/codes.zip", "other", None, 0, 0, "None"),
            ("2025-01/cut.zip", "bad_member", None, 0, 0, "None"),
            ("2025-01/error.zip", "bad_zip", None, 0, 0, "None"),
        }
        assert sorted((str(r.data_origem_arquivo), r.razao_social) for r in silver) == [
            (month, name) for month in ("2024-12-01", "2025-01-01") for name in ("ACME", 'B "C" É')
        ]
        assert partners.count() == 3


def test_lines_longer_than_a_chunk(monkeypatch):
    monkeypatch.setattr(A, "CHUNK_BYTES", 7)
    root = folder("chunks-")
    write_zip(f"{root}/2025-01/a.zip", a="first\n\nthe third line is long\nend")
    reader = A.ZipReader({"path": root})
    rows = [row for p in reader.partitions() for batch in reader.read(p) for row in batch.to_pylist()]
    assert [(r["line_no"], r["line"]) for r in rows] == [(1, "first"), (2, ""), (3, "the third line is long"), (4, "end")]


class Server:
    """Serves one made-up body and breaks the connection after every ``step`` bytes."""

    def __init__(self, log: str, step: int, ranges: bool = True):
        self.log, self.step, self.ranges = log, step, ranges
        self.body = b"PK" + bytes(range(256)) * 20

    def __call__(self, request):
        wanted = None if isinstance(request, str) else request.get_header("Range")
        with open(self.log, "a") as log:
            log.write(f"{wanted}\n")
        start = int(wanted[6:-1]) if wanted and self.ranges else 0
        reply = io.BytesIO(self.body[start : start + self.step])
        reply.status = 206 if start else 200
        reply.headers = {"Content-Length": str(len(self.body) - start), "ETag": "v1"}
        return reply


@pytest.mark.parametrize(
    ("step", "ranges", "status", "asked"),
    [
        (2000, True, "ok", ["None", "bytes=2000-", "bytes=4000-"]),
        (2000, False, "download_error", ["None", *["bytes=2000-"] * 3]),
        (9000, True, "ok", ["None"]),
        (1000, True, "download_error", ["None", "bytes=1000-", "bytes=2000-", "bytes=3000-"]),
    ],
)
def test_a_cut_download_goes_on_where_it_stopped(spark, step, ranges, status, asked):
    root = folder("resume-")
    manifest = spark.createDataFrame([("2025-01", "Empresas0", "http://nowhere/x.zip")], "month string, archive string, url string")
    server = Server(f"{root}/log", step, ranges)
    (row,) = I.fetch_archives(manifest, f"{root}/out", 1, server, retries=3, wait=0.0).collect()
    assert row.status == status and open(server.log).read().split("\n")[:-1] == asked
    files = [os.path.join(d, f) for d, _, names in os.walk(f"{root}/out") for f in names]
    assert files == ([row.path] if status == "ok" else [])
    assert status != "ok" or open(row.path, "rb").read() == server.body


def test_folders_are_synchronised_by_content(spark):
    source, dest = folder("sync-from-"), folder("sync-to-")
    body = b"some line\n" * 50
    copies = {"new": None, "same": body, "cut": body[:77], "empty": b"", "damaged": b"#" + body[1:], "cut and damaged": b"#" + body[1:90], "longer": body + b"x"}
    for name, copy in copies.items():
        with open(f"{source}/{name}", "wb") as out:
            out.write(body)
        if copy is not None:
            with open(f"{dest}/{name}", "wb") as out:
                out.write(copy)
    files = spark.createDataFrame([(n,) for n in copies], "file_name string")
    got = {r.file_name: r for r in I.sync_files(files, source, dest).collect()}
    assert {n: (r.action, r.bytes_sent) for n, r in got.items()} == {
        "new": ("copied", 500),
        "same": ("kept", 0),
        "cut": ("continued", 423),
        "empty": ("continued", 500),
        **dict.fromkeys(["damaged", "cut and damaged", "longer"], ("replaced", 500)),
    }
    assert {(r.size, r.sha256) for r in got.values()} == {(500, hashlib.sha256(body).hexdigest())}
    assert {open(f"{dest}/{n}", "rb").read() for n in os.listdir(dest)} == {body} and len(os.listdir(dest)) == len(copies)
    assert {r.action for r in I.sync_files(files, source, dest).collect()} == {"kept"}
