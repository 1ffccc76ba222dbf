"""Token ids of a corpus in binary files, with Elias-Fano coded document boundaries.

Each file holds the documents of one range of ids, in ascending order::

    ids          all documents' token ids, one after the other, 2 or 4 bytes each
    boundaries   where each document begins, and where the last one ends
    doc_ids      the documents' ids, less the first one
    footer       JSON with the sizes of the parts, then its own length in 4 bytes

Boundaries and document ids never fall, so both are Elias-Fano coded: about
two bits a document beyond the bits that tell neighbours apart.  A sample of
the positions of set bits lets ``EliasFano.get`` return any entry by reading
a few words, without unpacking the rest.
"""

from __future__ import annotations

import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regsnap.llm.common import shared_folder, stored
from regsnap.llm.encoding import encoder

#: One position in so many is stored for select.
SAMPLE = 256


class EliasFano:
    """A non-decreasing list of non-negative integers in near-minimal space, with random access."""

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.low_bits, self.low, self.high, self.samples = n, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        spread = int(values[-1]) // n if n else 0
        low_bits = max(0, spread.bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((values[:, None] >> shifts & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        at = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(at[-1]) + 1 if n else 0, np.uint8)
        bits[at] = 1
        return cls(n, low_bits, low, np.packbits(bits, bitorder="little"), at[::SAMPLE].astype("<u4"))

    def all(self) -> np.ndarray:
        """Every value at once."""
        bits = np.unpackbits(self.low, bitorder="little")[: self.n * self.low_bits].reshape(self.n, self.low_bits)
        low = (bits.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1, dtype=np.int64)
        at = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return ((at - np.arange(self.n)) << self.low_bits) + low

    def get(self, i: int) -> int:
        """The value at index ``i``: the place of set bit ``i`` gives its high part."""
        at, skip = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte = at // 8
        skip += int(np.bitwise_count(self.high[byte] & ((1 << at % 8) - 1)))
        while (ones := int(np.bitwise_count(self.high[byte]))) <= skip:
            skip -= ones
            byte += 1
        place = byte * 8 + int(np.flatnonzero(np.unpackbits(self.high[byte : byte + 1], bitorder="little"))[skip])
        first = i * self.low_bits
        packed = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8].tobytes(), "little")
        return (place - i << self.low_bits) + (packed >> first % 8 & (1 << self.low_bits) - 1)

    def parts(self) -> list[bytes]:
        return [self.low.tobytes(), self.high.tobytes(), self.samples.tobytes()]


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a local path or URI, and the path in it."""
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path.removeprefix("file:")


def _write_file(folder: str, docs: Iterator[tuple[int | None, bytes]], dtype: np.dtype) -> tuple[str, int, int]:
    """Write one file and return its path, documents and ids.  Every try of a task has its own name."""
    fs, root = filesystem(folder)
    fs.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}.ids"
    doc_ids, ends, missing, total = [], [0], 0, 0
    with fs.open_output_stream(posixpath.join(root, name)) as out:
        for doc_id, ids in docs:
            out.write(ids)
            total += len(ids) // dtype.itemsize
            ends.append(total)
            if doc_id is None:
                missing += 1
            else:
                doc_ids.append(doc_id)
        first = doc_ids[0] if doc_ids else 0
        coded = {
            "boundaries": EliasFano.of(np.array(ends)),
            "doc_ids": EliasFano.of(np.array([d - first for d in doc_ids], object)),
        }
        footer = {"dtype": dtype.str, "ids": total, "first_doc_id": first, "without_doc_id": missing}
        for key, x in coded.items():
            parts = x.parts()
            footer[key] = {"n": x.n, "low_bits": x.low_bits, "bytes": [len(p) for p in parts]}
            for part in parts:
                out.write(part)
        tail = json.dumps(footer).encode()
        out.write(tail + len(tail).to_bytes(4, "little"))
    return name, len(ends) - 1, total


class TokenFile:
    """Reads one file: its boundaries at once, ids as they are asked for."""

    def __init__(self, path: str):
        fs, at = filesystem(path)
        self.file = fs.open_input_file(at)
        size = self.file.size()
        length = int.from_bytes(self.file.read_at(4, size - 4), "little")
        self.footer = json.loads(self.file.read_at(length, size - 4 - length))
        self.dtype = np.dtype(self.footer["dtype"])
        start = self.footer["ids"] * self.dtype.itemsize
        for key in ("boundaries", "doc_ids"):
            about, parts = self.footer[key], []
            for n, dtype in zip(about["bytes"], ("u1", "u1", "<u4"), strict=True):
                parts.append(np.frombuffer(self.file.read_at(n, start), dtype))
                start += n
            setattr(self, key, EliasFano(about["n"], about["low_bits"], *parts))

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self.file.close()

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids from position ``first`` up to ``last``."""
        width = self.dtype.itemsize
        return np.frombuffer(self.file.read_at((last - first) * width, first * width), self.dtype)

    def document(self, i: int) -> np.ndarray:
        """The ids of the file's document number ``i``."""
        return self.ids(self.boundaries.get(i), self.boundaries.get(i + 1))

    def all_doc_ids(self) -> list[int | None]:
        first = self.footer["first_doc_id"]
        return [None] * self.footer["without_doc_id"] + [first + int(x) for x in self.doc_ids.all()]


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 1) -> DataFrame:
    """Encode every whole text and write the ids in ascending order of ``doc_id``.

    Each document ends with ``end_id``; null and empty texts hold it alone.
    Rows without an id come first, and equal ids follow each other, ordered
    by text.  Returns the list of files: ``(shard, file, n_docs, n_ids,
    start)`` with ``start`` the number of ids in all files before.  Files that
    it doesn't list, left by tasks that were repeated, belong to no corpus.
    There is a file for each shuffle partition with documents.  The
    tokenizer's file must lie on every machine.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, dtype = encoder(tokenizer_path).encode, encoder(tokenizer_path).dtype
        end = np.array([end_id], dtype).tobytes()
        docs_ = (
            (doc_id, encode(text.as_py()) + end)
            for batch in batches
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
        )
        if (head := next(docs_, None)) is not None:
            shard = TaskContext.get().partitionId()
            name, n_docs, n_ids = _write_file(folder, (d for part in ([head], docs_) for d in part), dtype)
            yield pa.RecordBatch.from_pydict({"shard": [shard], "file": [name], "n_docs": [n_docs], "n_ids": [n_ids]})

    written = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(run, "shard bigint, file string, n_docs bigint, n_ids bigint")
    )
    files = stored(written, "token-file-list")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame, folder: str, chunk_ids: int = 1 << 22) -> DataFrame:
    """What the listed files hold: ``(doc_id, start, n_tokens, ids_crc32)`` for every document.

    ``start`` counts the ids of all documents before it; the checksum is over
    the ids as little-endian 32-bit integers.  A task reads a file in pieces
    of about ``chunk_ids`` ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, base in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with TokenFile(posixpath.join(folder, name)) as file:
                    ends, doc_ids = file.boundaries.all(), file.all_doc_ids()
                    i = 0
                    while i < len(doc_ids):
                        j = max(i + 1, int(np.searchsorted(ends, ends[i] + chunk_ids, "right")) - 1)
                        ids, at = file.ids(int(ends[i]), int(ends[j])).astype("<u4"), ends[i : j + 1] - ends[i]
                        sums = [zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:], strict=False)]
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(doc_ids[i:j], pa.int64()),
                                pa.array(base + ends[i:j], pa.int64()),
                                pa.array(np.diff(at), pa.int64()),
                                pa.array(sums, pa.int64()),
                            ],
                            ["doc_id", "start", "n_tokens", "ids_crc32"],
                        )
                        i = j

    n_files = max(1, files.count())
    return (
        files.select("file", "start")
        .repartition(n_files, "file")  # few rows, but each stands for a file
        .mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    )


def token_corpus(docs: DataFrame, tokenizer_path: str, folder: str | None = None) -> DataFrame:
    """Write ``docs`` as token files and return each document as the files hold it.

    Without a ``folder`` the files go to a new one in the session's shared folder.
    """
    folder = folder or shared_folder(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, tokenizer_path, folder), folder)
