"""Collocations against counting every phrase, on small made-up texts."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from regsnap.llm import collocations


def plain_collocations(rows, min_count: int, top: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in range(1, 6) for i in range(len(words) - n + 1))
    candidates = {x: n for x, n in counts.items() if len(x[1]) > 1 and n >= min_count}
    covered = {
        (lang, words[i : i + n])
        for (lang, words), count in candidates.items()
        for n in range(2, len(words))
        for i in range(len(words) - n + 1)
        if count >= counts[lang, words[i : i + n]]
    }
    found = defaultdict(list)
    for (lang, words), a in candidates.items():
        if (lang, words) not in covered:
            parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, k = min((1000 * a * totals[lang] // (left * right), k) for k, (left, right) in enumerate(parts))
            found[lang].append((-score, -a, " ".join(words).encode(), *parts[k]))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, phrases in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(phrases)[:top], 1)
    )


def made_up_rows() -> list[tuple[str | None, str | None]]:
    rng = random.Random(5)
    words = ["the", "Of", "É", "new", "york", "a", "b", "c", "--", " x"]
    rows = [
        ("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", ".\n"]) for _ in range(rng.randrange(60))), lang)
        for _ in range(60)
        for lang in ("en", "de", None)
    ]
    return [*rows, (None, "en"), ("", "xx"), ("a a a a a a a a a a a a", "en"), ("in the long run " * 400, "en"), (",.;", None)]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 400])
def test_collocations_match_counting_every_phrase(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(collocations, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(collocations, "RUN_BYTES", shard_bytes)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "text string, lang string, phrase string, count int")
    got = collocations.collocations(docs, min_count=12, top=40)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 12, 40)


def test_a_full_table_changes_nothing(spark):
    """With a table too small for its phrases, others are counted too but don't reach the result."""
    docs = spark.createDataFrame(made_up_rows(), "text string, lang string")
    small, large = (collocations.phrase_counts(docs, 12, table_bits=b).collect() for b in (7, 26))
    assert sorted(small) == sorted(large)


def test_no_texts_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_a_shard_is_mined_in_little_memory():
    """A full shard of made-up texts takes a few times its size, and its phrases are counted across slices."""
    text = "in the long run we are all here again " * 1000
    texts = [text] * (collocations.SHARD_BYTES // len(text) + 1)
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": ["en"] * len(texts)})
    tracemalloc.start()
    (shard,) = collocations._shards(iter([batch]))
    counts = np.concatenate([n for _, n in collocations._shard_counts(shard, range(1, 3), None)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Nine words, eight pairs inside a sentence and one from each to the next.
    assert len(shard) > 1 and sorted(counts) == [999 * len(texts)] + [1000 * len(texts)] * 17
    assert peak < 12 * collocations.SHARD_BYTES


def test_shards_hand_on_rows_in_proportion_to_the_texts(spark):
    """Five times as many made-up texts in five times as many shards give about five times as many rows."""
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(200_000)]
    rows = [(" ".join(words[i : i + 50]), "en") for i in range(0, len(words), 50)]

    def handed_on(share: int, shards: int) -> int:
        docs = spark.createDataFrame(rows[: len(rows) // share], "text string, lang string").repartition(shards)
        return collocations._hash_counts(docs, range(1, 3)).count()

    small, large = handed_on(5, 2), handed_on(1, 10)
    assert 4 * small < large < 6 * small


def test_longer_phrases_need_frequent_parts():
    """Of made-up texts, only those phrases are looked for whose parts, one word shorter, are all known."""
    words = collocations.Words(pa.RecordBatch.from_pydict({"text": ["a b c d. a b x"], "lang": ["en"]}))
    hashes = {words.phrase(i, n): h for n, first, found in words.phrases(range(1, 4)) for i, h in zip(first, found, strict=True)}
    table = np.zeros(1 << 20, np.uint64)
    for known in ("a", "b", "c", "d", "a b", "b c"):
        for bit in (int(hashes[known]) >> 38, int(hashes[known]) & ((1 << 26) - 1)):
            table[bit >> 6] |= np.uint64(1 << (bit & 63))
    assert [words.phrase(i, 3) for _, first, _ in words.phrases(range(3, 4), table) for i in first] == ["a b c"]
