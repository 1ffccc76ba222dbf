"""Phrases whose words go together more often than chance, counted by their hashes.

Each shard, a bounded run of texts inside a task, gives the hashes of its
phrases with their counts, and these are added up over all shards.  So what a
shard hands on depends on its own texts, however many others there are.  With
each hash goes a place, by which a last pass finds a text that holds the
phrase; so the words of a frequent phrase are read from about one text.

Words and pairs of words come first.  A longer phrase is only looked for where
both phrases that are one word shorter are frequent, which few are.

Python tasks hash and count words as NumPy arrays; all totals and scores are
DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regsnap.llm.common import broadcast_below, stored, text_slices

BREAKS = b".,;:!?\n\x0b\x0c\r"
SPACES = b" \t"
#: The least text in one shard, if its task has as much; a shard holds less than twice that or ends in a longer text.
SHARD_BYTES = 12 << 20
#: A shard's phrases are counted in so many parts, one after another.
COUNTED_PARTS = 8
#: Text that is searched at once in the last pass.
RUN_BYTES = 4 << 20
#: Bytes whose hashes are computed at once.
BLOCK_BYTES = 1 << 20
UNKNOWN_LANG = "und"
MAX_BROADCAST_LANGS = 100_000

KIND = np.zeros(256, np.uint8)
KIND[list(SPACES)], KIND[list(BREAKS)] = 1, 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    """``base`` to the power of 0 up to ``size``, modulo 2**64."""
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(size, base, np.uint64)))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


class Words:
    """The words of some texts laid end to end: where they are, their hashes, languages and pieces.

    A word's place is a number of 16 bits that its whole text determines.
    """

    def __init__(self, batch: pa.RecordBatch):
        texts = pc.fill_null(batch.column("text"), "").cast(pa.binary()).to_pylist()
        self.data = LOWER[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]  # a line end parts two texts
        kind = KIND[self.data]
        narrow = np.int32 if len(kind) < 1 << 31 else np.int64
        edges = np.flatnonzero(np.diff(kind == 0, prepend=False, append=False)).astype(narrow)
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(kind == 2, dtype=np.int32)[self.starts]
        langs = pc.fill_null(batch.column("lang"), UNKNOWN_LANG).dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        upto = np.cumsum([len(t) + 1 for t in texts])
        text = np.searchsorted(upto, self.starts, "right")
        self.lang = langs.indices.to_numpy()[text]
        self.place = np.array([xxhash.xxh64_intdigest(t) & 0xFFFF for t in texts], np.uint16)[text]
        self.hashes = self._hashes()

    def _hashes(self) -> np.ndarray:
        """Each word's bytes as a polynomial, from sums over all bytes before its start and its end."""
        found = np.empty(len(self.starts), np.uint64)
        first = 0
        while first < len(found):
            low = self.starts[first]
            last = max(first + 1, np.searchsorted(self.ends, low + BLOCK_BYTES, "right"))
            size = max(BLOCK_BYTES, 1 << int(self.ends[last - 1] - low).bit_length())
            block = self.data[low : self.ends[last - 1]]
            sums = np.append(np.uint64(0), np.cumsum((block + np.uint64(1)) * _powers(BASE, size)[: len(block)]))
            starts, ends = self.starts[first:last] - low, self.ends[first:last] - low
            found[first:last] = (sums[ends] - sums[starts]) * _powers(pow(BASE, -1, 1 << 64), size)[starts]
            first = last
        return _mixed(found)

    def phrases(
        self, lengths: range, frequent: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each number of words: that number, each phrase's first word, and its hash with its language.

        With a table of ``frequent`` phrases, only those whose shorter parts are all in it.
        """
        seeds = np.array([xxhash.xxh64_intdigest(lang) for lang in self.langs], np.uint64)
        first = np.arange(len(self.hashes), dtype=self.starts.dtype)
        hashes = np.zeros(0, np.uint64) if not len(first) else seeds[self.lang]
        for n in range(1, lengths.stop):
            there = first + n - 1 < len(self.hashes)
            first, hashes = first[there], hashes[there]
            same = self.piece[first + n - 1] == self.piece[first]
            first, hashes = first[same], hashes[same]
            hashes = _mixed(hashes * np.uint64(BASE) + self.hashes[first + n - 1])
            if n in lengths:
                yield n, first, hashes
            if frequent is not None and n + 1 < lengths.stop:
                known = np.zeros(len(self.hashes) + 1, bool)
                known[first] = _in_table(hashes, frequent)
                kept = known[first] & known[first + 1]
                first, hashes = first[kept], hashes[kept]

    def phrase(self, first: int, n: int) -> str:
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.starts[first : first + n], self.ends[first : first + n])).decode()


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """The texts of a task in as few runs as memory allows, each in slices.

    The rest at the end joins the run before: a small shard of its own would
    hand on many phrases again that the other one has.
    """
    full: list[pa.RecordBatch] = []
    rest: list[pa.RecordBatch] = []
    held = 0
    for part in text_slices(batches, SHARD_BYTES // 12):
        rest.append(part)
        held += pc.sum(pc.binary_length(part.column("text"))).as_py() or 0
        if held >= SHARD_BYTES:
            if full:
                yield full
            full, rest, held = rest, [], 0
    if full or rest:
        yield full + rest


def _shard_counts(
    shard: list[pa.RecordBatch], lengths: range, frequent: np.ndarray | None
) -> Iterator[tuple[tuple[np.ndarray, np.ndarray], np.ndarray]]:
    """The different phrases of a shard by their hashes, each with one of its places, and their counts, a part of them at a time.

    Only hashes and places are kept of the whole shard; all else that finding words takes is held for one slice.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for words in map(Words, shard):
        found += [(hashes, words.place[first]) for _, first, hashes in words.phrases(lengths, frequent)]
    for k in range(COUNTED_PARTS):
        chosen = [h % np.uint64(COUNTED_PARTS) == k for h, _ in found]
        places = np.concatenate([p[c] for (_, p), c in zip(found, chosen, strict=True)])
        hashes, at, counts = np.unique(
            np.concatenate([h[c] for (h, _), c in zip(found, chosen, strict=True)]), return_index=True, return_counts=True
        )
        yield (hashes, places[at]), counts


def _hash_counts(rows: DataFrame, lengths: range, shorter: Broadcast | None = None) -> DataFrame:
    """``(hash, place, count)`` of each phrase of the given lengths, once from each shard that has it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            for (found, places), counts in _shard_counts(shard, lengths, shorter and shorter.value):
                columns = [pa.array(found.view(np.int64)), pa.array(places.astype(np.int32)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["hash", "place", "count"])

    return rows.mapInArrow(run, "hash bigint, place int, count bigint")


def _frequent(rows: DataFrame, min_count: int, lengths: range, shorter: Broadcast | None = None) -> DataFrame:
    """``(hash, place, count)`` of each phrase of the given lengths that occurs at least ``min_count`` times in all texts."""
    # A shard has counted its own phrases, so adding up before the shuffle would save next to nothing.
    counts = _hash_counts(rows, lengths, shorter).repartition("hash").groupBy("hash")
    totals = counts.agg(F.min("place").alias("place"), F.sum("count").alias("count"))
    return stored(totals.where(F.col("count") >= min_count), "frequent-phrases")


def _bit_table(phrases: DataFrame, table_bits: int) -> np.ndarray:
    """A table of ``2**table_bits`` bits in which two bits of every phrase's hash are set; others rarely have both."""
    both = F.array(F.shiftrightunsigned("hash", 64 - table_bits), F.col("hash").bitwiseAND((1 << table_bits) - 1))
    bits = phrases.select(F.explode(both).alias("bit"))
    cells = (
        bits.groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits"))
        .toArrow()
    )
    table = np.zeros(1 << (table_bits - 6), np.uint64)
    table[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy().view(np.uint64)
    return table


def _in_table(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    table_bits = (len(table) * 64).bit_length() - 1
    found = np.ones(len(hashes), bool)
    for bit in (hashes >> np.uint64(64 - table_bits), hashes & np.uint64((1 << table_bits) - 1)):
        found &= (table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def _at_place(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """One hash of phrase and place; ``AT_PLACE`` is the same for a DataFrame."""
    places = places.astype(np.uint64)
    return hashes ^ places ^ (places << np.uint64(48))


AT_PLACE = "hash ^ place ^ shiftleft(cast(place as bigint), 48) as hash"


def phrase_counts(docs: DataFrame, min_count: int = 100, max_words: int = 5, table_bits: int = 26) -> DataFrame:
    """``(lang, phrase, n_words, count)`` of every phrase of 1 to ``max_words`` words with at least ``min_count`` occurrences.

    The phrase ``''`` of 0 words counts all words of a language.  Letters A-Z
    are lower-cased; phrases don't cross ``.,;:!?`` or line ends, and are
    written with single spaces.  Overlapping occurrences count each.  A null
    ``lang`` is ``und``; null and empty texts have no words.
    Frequent phrases are looked up in tables of ``2**table_bits`` bits that go
    to every task.  A table that is small for its phrases lets others through,
    which cost time but change nothing.
    """
    rows = docs.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    context = rows.sparkSession.sparkContext
    frequent = _frequent(rows, min_count, range(1, min(max_words, 2) + 1))
    known = context.broadcast(_bit_table(frequent, table_bits))
    for n in range(3, max_words + 1):
        longer = _frequent(rows, min_count, range(n, n + 1), known)
        known = context.broadcast(known.value | _bit_table(longer, table_bits))
        frequent = frequent.union(longer)
    placed = context.broadcast(_bit_table(frequent.selectExpr(AT_PLACE), table_bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in map(Words, text_slices(batches, RUN_BYTES)):
            totals = np.bincount(words.lang, minlength=len(words.langs))
            yield _named(words.langs, [""] * len(words.langs), 0, None, totals)
            for n, first, hashes in words.phrases(range(1, max_words + 1), known.value):
                there = _in_table(_at_place(hashes, words.place[first]), placed.value)
                found, at = np.unique(hashes[there], return_index=True)
                at = first[there][at]
                yield _named([words.langs[i] for i in words.lang[at]], [words.phrase(i, n) for i in at], n, found, None)

    named = rows.mapInArrow(run, "lang string, phrase string, n_words int, hash bigint, words bigint")
    return (
        named.groupBy("lang", "phrase", "n_words", "hash")
        .agg(F.sum("words").alias("words"))
        .join(frequent.drop("place"), "hash", "left")
        .select("lang", "phrase", "n_words", F.coalesce("words", "count").alias("count"))
        .where("count is not null")
    )


def _named(
    langs: list[str], phrases: list[str], n_words: int, hashes: np.ndarray | None, words: np.ndarray | None
) -> pa.RecordBatch:
    columns = [
        pa.array(langs, pa.string()),
        pa.array(phrases, pa.string()),
        pa.array(np.full(len(langs), n_words, np.int32)),
        pa.nulls(len(langs), pa.int64()) if hashes is None else pa.array(hashes.view(np.int64)),
        pa.nulls(len(langs), pa.int64()) if words is None else pa.array(words, pa.int64()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n_words", "hash", "words"])


def _joined_words(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(
    docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000, covered_percent: int = 100
) -> DataFrame:
    """The ``top`` phrases of each language by how much more often than by chance their parts meet.

    Returns ``(lang, rank, phrase, a, l, r, n, score)``.  A phrase of 2 or
    more words with ``a`` occurrences is cut in two where the score
    ``floor(1000 * a * n / (l * r))`` is lowest, ties at the earliest place;
    ``l`` and ``r`` count the parts and ``n`` all words of the language.
    A phrase is left out if a longer one holds it and has at least
    ``covered_percent`` of its count.  Ranks go by score, then count, both
    falling, then phrase.  ``phrase_counts`` tells how texts are read; no
    texts give no phrases.
    """
    counts = stored(phrase_counts(docs, min_count, max_words), "phrase-counts")
    totals = counts.where("n_words = 0").select("lang", F.col("count").alias("n"))
    phrases = counts.where("n_words > 1").select("lang", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang",
        "phrase",
        "a",
        "cut",
        _joined_words(F.col("words"), 1, F.col("cut")).alias("first"),
        _joined_words(F.col("words"), F.col("cut") + 1, F.size("words")).alias("rest"),
    )
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r"))
    # Products may pass 64 bits, so they are taken as decimals; ``div`` drops the remainder.
    score = F.expr("(1000BD * a * cast(n as decimal(19,0))) div (cast(l as decimal(19,0)) * r)")
    scored = (
        cuts.join(left, ["lang", "first"])
        .join(right, ["lang", "rest"])
        .join(broadcast_below(totals, MAX_BROADCAST_LANGS), "lang")
        .withColumn("score", score)
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    )
    length = F.size("words") - 1
    shorter = F.array(_joined_words(F.col("words"), 1, length), _joined_words(F.col("words"), 2, length))
    covers = (
        phrases.where(F.size("words") > 2)
        .select("lang", F.explode(shorter).alias("phrase"), F.col("a").alias("longer"))
        .groupBy("lang", "phrase")
        .agg(F.max("longer").alias("longer"))
    )
    kept = scored.join(covers, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (
        kept.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
    )
