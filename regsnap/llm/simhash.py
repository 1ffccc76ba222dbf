"""Near-duplicate documents by 64-bit SimHash fingerprints.

A document's fingerprint is the bitwise majority over the hashes of its word
shingles.  Documents whose fingerprints differ in few bits are linked, and
linked documents form groups.  Only distinct fingerprints are compared:

1. The 64 bits are cut into ``max_bits + 2`` segments.  Two fingerprints
   within ``max_bits`` bits agree in at least two whole segments, so grouping
   by every pair of segments brings each such couple together, and hardly
   any other.
2. Inside a group each fingerprint gets a pivot table: its Hamming distances
   to ``PIVOTS``.  By the triangle inequality, two fingerprints whose
   distances to any pivot differ by more than ``max_bits`` are themselves
   further apart; such pairs are discarded, the rest verified bit by bit.
3. A group gives one link per fingerprint (a spanning forest), not all its
   pairs, and the links of all groups are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.llm.common import stored
from regsnap.operators.graphs import connected_components

SEED = 42
#: Reference fingerprints for the distance tables, drawn by hashing 0, 1, 2 ...
PIVOTS = np.array([xxhash.xxh64_intdigest(str(i), SEED) for i in range(32)], np.uint64)
#: Fingerprints that one task compares with each other; larger groups are cut into blocks.
BLOCK = 4096


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of one text (UTF-8) as an unsigned integer; 0 for a text without words.

    A-Z are lower-cased and words end at ASCII white space.  A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):  # a very long text a piece at a time
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fp)``: every document's fingerprint as a signed 64-bit integer."""
    schema = docs.select(F.col(id_col).cast("bigint").alias("id"), F.lit(0).cast("bigint").alias("fp")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], ["id", "fp"])

    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, schema
    )


def linked(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among ``fps``, as index pairs ``(root, member)``.

    Walks each component from its first fingerprint and removes what it
    reaches, so a dense cluster is not compared pair by pair.
    """
    table = np.bitwise_count(fps[:, None] ^ PIVOTS).astype(np.int8)
    left, edges = np.arange(len(fps)), []
    while left.size > 1:
        root, left = left[0], left[1:]
        queue = [root]
        while queue and left.size:
            at = queue.pop()
            near = np.flatnonzero(np.abs(table[left] - table[at]).max(axis=1) <= max_bits)
            near = near[np.bitwise_count(fps[left[near]] ^ fps[at]) <= max_bits]
            if near.size:
                reached = left[near]
                queue.extend(reached)
                edges.extend((root, x) for x in reached)
                left = np.delete(left, near)
    return edges


def fingerprint_links(distinct: DataFrame, max_bits: int, block: int = BLOCK) -> DataFrame:
    """Links ``(src, dst)`` that connect all distinct fingerprints ``fp`` within ``max_bits`` bits."""
    cuts = np.linspace(0, 64, max_bits + 3).round().astype(int)
    segments = [sum(1 << i for i in range(a, b)) for a, b in zip(cuts, cuts[1:], strict=False)]
    masks = np.array([a | b for a, b in combinations(segments, 2)], np.uint64).view(np.int64)
    keys = distinct.select(
        "fp",
        F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(int(m))) for m in masks])).alias("band", "key"),
    )
    # A group above one block is cut by hash; every two of its blocks meet in one task.
    large = (
        keys.groupBy("band", "key")
        .count()
        .where(F.col("count") > block)
        .select("band", "key", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    groups = (
        keys.join(large, ["band", "key"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .groupBy("band", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("fp").alias("fps"))
        .where(F.size("fps") > 1)
        .select("fps")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, found = batch.column("fps"), []
            ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            for a, b in zip(ends, ends[1:], strict=False):
                fps = np.ascontiguousarray(values[a:b])
                if edges := linked(fps.view(np.uint64), max_bits):
                    found.append(fps[np.array(edges)])
            pairs = np.concatenate(found) if found else np.empty((0, 2), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])

    return groups.mapInArrow(run, "src bigint, dst bigint")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document's fingerprint and near-duplicate group.

    Returns ``(<id_col>, fingerprint, component_id)``, one row for each row of
    ``docs``: the fingerprint as 16 hexadecimal digits and the smallest id
    reachable over links of at most ``max_bits`` bits, the document's own
    included.  Empty, blank and null texts have fingerprint 0 and are linked
    like any other; a row without an id is linked too but names no group
    unless its whole group lacks ids (then null).  Other columns of ``docs``
    are not read.  No documents give no rows.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first"))
    roots = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    groups = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    groups = stored(groups, "fingerprint-groups")
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    named = groups.select("fp", "root").join(smallest, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``.

    Repeated rows count as copies.  Rows without a ``doc_id`` can't be told
    apart by it, so of those one row for each different text stays.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    later = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    text_key = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    return (
        docs.join(later, "doc_id", "left_anti")
        .withColumn("_text_key", text_key)
        .dropDuplicates(["doc_id", "_text_key"])
        .select(*docs.columns)
    )
