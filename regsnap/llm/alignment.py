"""How two tokenizers cut the same texts: tokens that end together, and how often they do.

Each text is encoded by tokenizer A (a ``tokenizers`` file, byte-level) and by
tokenizer B (a ``sentencepiece`` model).  One NumPy state vector holds a
pointer into the A tokens and one into the B tokens for every text of a batch.
A step moves all of them at once: the pointer whose token ends first goes on,
and where both tokens end at the same byte it records a link and a cut.
Finished texts leave the vector.

How often a pair of ids is linked is counted over the whole corpus.  Texts are
kept in chunks that list their different pairs once, so only those lists, and
not every link, go through the join with the counts.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from regsnap.llm.common import text_slices
from regsnap.llm.encoding import BYTE_LETTERS

#: Text in one chunk; a longer text is a chunk of its own.
CHUNK_BYTES = 4 << 20
#: Text that is aligned at once; what that takes is a large multiple of it.
SLICE_BYTES = 512 << 10
#: Words that are encoded at once.
NEW_WORDS = 4096
#: Long texts take a place in the state vector for each so many bytes, which keeps the number of steps low.
LANE_BYTES = 1024
#: Where a word is parted from the next by a space, neither tokenizer joins the two sides.
CUT = re.compile(r"(?<=\S)(?= +[^ ])")
LONG_WORD = 64
SPACE = "▁"
PAIR_COUNTS = pa.list_(pa.struct({"a": pa.int32(), "b": pa.int32(), "n": pa.int64()}))


class PairEncoder:
    """Encodes texts by both tokenizers; each different word is encoded once and kept, up to ``max_words`` of them."""

    def __init__(self, path_a: str, path_b: str, max_words: int = 500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=path_b)
        byte_of = {letter: byte for byte, letter in BYTE_LETTERS.items()}
        entries = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.bytes_a = [bytes(byte_of[c] for c in e) if all(c in byte_of for c in e) else e.encode() for e in entries]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)
        ]
        #: Whether no token of either spans a cut, so that words can be encoded alone.
        self.by_word = not any(CUT.search(t.decode(errors="replace")) for t in (*self.bytes_a, *self.bytes_b))
        self.max_words = max_words
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def _learn(self, words: set[str]) -> None:
        if len(self.known) + len(words) > self.max_words:
            self.known.clear()
        for new in map(list, batched([w for w in words if w not in self.known], NEW_WORDS)):
            ids_a = self.a.encode_batch_fast(new, add_special_tokens=False)
            ids_b = self.b.encode([w[1:] for w in new], num_threads=1)  # it puts the first space there itself
            for word, a, b in zip(new, (x.ids for x in ids_a), ids_b, strict=True):
                whole = word.encode()
                same = b"".join(map(self.bytes_a.__getitem__, a)) == whole == b"".join(map(self.bytes_b.__getitem__, b))
                self.known[word] = (array("i", a).tobytes(), array("i", b).tobytes()) if same else None

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The A and B ids of each text behind a space; none for empty texts and those that don't decode to themselves."""
        split = [(CUT.split(f" {t}") if self.by_word else [f" {t}"]) if t else [] for t in texts]
        words = set().union(*split)
        self._learn(words)
        found = []
        for parts in split:
            ids = [self.known[w] for w in parts]
            if None in ids:
                ids = []
            found.append(tuple(np.frombuffer(b"".join(x[side] for x in ids), np.int32) for side in (0, 1)))
        for word in words:
            if len(word) > LONG_WORD:
                del self.known[word]
        return found


@lru_cache(maxsize=1)
def pair_encoder(path_a: str, path_b: str) -> PairEncoder:
    """The encoder of two tokenizer files, kept with its words for the later tasks of a Python worker."""
    return PairEncoder(path_a, path_b)


def linked_tokens(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The A and B tokens that end at the same byte, as two arrays of token numbers in rising order.

    ``ends_a`` and ``ends_b`` are the rising end offsets of the tokens of all
    texts laid end to end.  ``starts`` are rising offsets, the first of them
    0; a pair of pointers starts at each, and all move in lockstep.
    """
    a, b = np.searchsorted(ends_a, starts, "right"), np.searchsorted(ends_b, starts, "right")
    stop_a, stop_b = np.append(a[1:], len(ends_a)), np.append(b[1:], len(ends_b))
    links_a, links_b = [], []
    while True:
        live = (a < stop_a) & (b < stop_b)
        if not live.all():
            a, b, stop_a, stop_b = a[live], b[live], stop_a[live], stop_b[live]
        if not len(a):
            break
        end_a, end_b = ends_a[a], ends_b[b]
        together = end_a == end_b
        links_a.append(a[together])
        links_b.append(b[together])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
    if not links_a:
        return a, b
    return np.sort(np.concatenate(links_a)), np.sort(np.concatenate(links_b))


class Aligner:
    """Aligns the texts of one batch at a time and writes their groups."""

    def __init__(self, encoder: PairEncoder):
        self.encoder = encoder
        self.sizes_a = np.array([len(t) for t in encoder.bytes_a])
        self.sizes_b = np.array([len(t) for t in encoder.bytes_b])
        # An id as it is written inside its group and at the end of its side.
        written = [(f"{i},", f"{i}|") for i in range(len(self.sizes_a))] + [(f"{i},", f"{i};") for i in range(len(self.sizes_b))]
        self.written = [text for both in written for text in both]

    def __call__(self, texts: list[str | None]) -> dict[str, list | np.ndarray]:
        ids = self.encoder.encode(texts)
        n_a, n_b = (np.array([len(x[side]) for x in ids], np.int64) for side in (0, 1))
        a, b = (np.concatenate([x[side] for x in ids]) for side in (0, 1))
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        upto_a, upto_b = np.cumsum(n_a), np.cumsum(n_b)
        text_starts = np.append(0, ends_a)[upto_a - n_a]
        total = ends_a[-1] if len(ends_a) else 0
        links_a, links_b = linked_tokens(
            ends_a, ends_b, np.union1d(text_starts[text_starts < total], np.arange(0, total, LANE_BYTES))
        )
        n_links = np.diff(np.searchsorted(links_a, upto_a), prepend=0)
        pairs, pair_of_link, counts = np.unique(
            a[links_a].astype(np.int64) << 32 | b[links_b], return_inverse=True, return_counts=True
        )
        return {
            "n_a": n_a,
            "n_b": n_b,
            "n_links": n_links,
            "groups": self._groups(a, b, links_a, links_b, upto_a + upto_b),
            "links": pair_of_link.astype(np.int32),
            "pairs": pairs,
            "counts": counts,
        }

    def _groups(self, a: np.ndarray, b: np.ndarray, links_a: np.ndarray, links_b: np.ndarray, upto: np.ndarray) -> list[str]:
        """Each text's groups: a group's A ids go before its B ids, and both before the next group."""
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[links_a] = last_b[links_b] = 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.append(0, links_b + 1)[group_a]] = 2 * a + last_a
        order[np.arange(len(b)) + (links_a + 1)[group_b]] = 2 * (b + len(self.sizes_a)) + last_b
        ends = upto.tolist()
        return [
            "".join(map(self.written.__getitem__, order[start:end].tolist()))[:-1]
            for start, end in zip([0, *ends], ends)
        ]


def _on_last_row(size: int, totals: dict[int, int]) -> pa.ListArray:
    """A column of ``size`` rows that lists a chunk's pairs with their counts on its last row and is null before."""
    pairs, counts = (np.fromiter(x, np.int64, len(totals)) for x in (totals.keys(), totals.values()))
    listed = pa.StructArray.from_arrays(
        [pa.array(pairs >> 32, pa.int32()), pa.array(pairs & 0xFFFFFFFF, pa.int32()), pa.array(counts)], ["a", "b", "n"]
    )
    offsets = pa.array(np.append(np.zeros(size), len(listed)), pa.int32(), mask=np.arange(size + 1) < size - 1)
    return pa.ListArray.from_arrays(offsets, listed)


def _aligned_slices(align: Aligner, batch: pa.RecordBatch, chunk: int) -> Iterator[list[pa.Array]]:
    """The columns of ``align_tokens`` for one chunk, a slice of it at a time; all slices number the chunk's pairs alike."""
    places: dict[int, int] = {}
    totals: Counter[int] = Counter()
    left = batch.num_rows
    for part in text_slices(iter([batch]), SLICE_BYTES):
        found = align(part.column("text").to_pylist())
        size = part.num_rows
        left -= size
        pairs = found["pairs"].tolist()
        at = np.array([places.setdefault(p, len(places)) for p in pairs], np.int32)
        totals.update(dict(zip(pairs, found["counts"].tolist(), strict=True)))
        yield [
            part.column("doc_id"),
            *(pa.array(found[c], pa.int64()) for c in ("n_a", "n_b", "n_links")),
            pa.array(found["groups"], pa.string()),
            pa.array(np.full(size, chunk), pa.int64()),
            pa.ListArray.from_arrays(np.append(0, np.cumsum(found["n_links"])).astype(np.int32), at[found["links"]]),
            pa.nulls(size, PAIR_COUNTS) if left else _on_last_row(size, totals),
        ]


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Every row of ``docs`` with its tokens by two tokenizers, cut into groups where tokens of both end.

    Returns ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_links`` (pairs of
    tokens that end at the same byte; each ends one group), ``groups`` (ids
    as ``a1,a2|b1;a3|b2,b3``), and what ``link_counts`` needs: ``chunk``,
    ``links`` and, on the last row of each chunk, ``pairs``.  Texts are
    encoded behind a space, and names of special tokens inside them are plain
    text.  Null and empty texts, and texts that either tokenizer's tokens
    don't give back byte for byte, have no tokens and ``''`` as groups.
    Repeated rows are aligned each; no other column is read.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    fields = (
        "n_a bigint, n_b bigint, n_links bigint, groups string, chunk bigint, links array<int>, "
        "pairs array<struct<a:int,b:int,n:bigint>>"
    )
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(fields).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = Aligner(pair_encoder(path_a, path_b))
        first = TaskContext.get().partitionId() << 32
        for chunk, batch in enumerate(text_slices(batches, CHUNK_BYTES), first):
            for columns in _aligned_slices(align, batch, chunk):
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(run, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How common each text's links are in the corpus: ``n_best`` and ``count_sum`` for every row.

    ``aligned`` is a stored result of ``align_tokens``; its other columns are
    passed on.  A pair of ids counts its links in all texts.  ``n_best`` is
    the number of a text's links whose pair is the commonest of its B id, ties
    included, and ``count_sum`` adds the counts of all its links.
    """
    pairs = aligned.where(F.col("pairs").isNotNull()).select("chunk", F.posexplode("pairs").alias("at", "pair"))
    pairs = pairs.select("chunk", "at", "pair.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    best = counts.groupBy("b").agg(F.max("count").alias("most"))
    rated = counts.join(best, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("is_best"))
    by_chunk = pairs.join(rated, ["a", "b"]).select(F.col("chunk").alias("in_chunk"), "at", "count", "is_best")
    texts = aligned.drop("pairs")
    passed_on = texts.drop("chunk", "links")
    schema = passed_on.withColumns({c: F.lit(0).cast("bigint") for c in ("n_best", "count_sum")}).schema

    def look_up(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        at, count, is_best = (pairs.column(c).to_numpy() for c in ("at", "count", "is_best"))
        counts, bests = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        counts[at], bests[at] = count, is_best
        links = texts.column("links").combine_chunks()
        ends = np.append(0, np.cumsum(links.value_lengths().to_numpy(zero_copy_only=False)))
        flat = links.flatten().to_numpy()
        kept = texts.drop_columns(["chunk", "links"])
        for name, values in (("n_best", bests), ("count_sum", counts)):
            kept = kept.append_column(name, pa.array(np.diff(np.append(0, np.cumsum(values[flat]))[ends])))
        return kept

    return texts.groupBy("chunk").cogroup(by_chunk.groupBy("in_chunk")).applyInArrow(look_up, schema)
