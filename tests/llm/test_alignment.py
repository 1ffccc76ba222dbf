"""Token alignment against a plain merge of both token lists, on small made-up texts."""

from __future__ import annotations

import os
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from regsnap.llm import alignment
from regsnap.llm.common import stored
from regsnap.llm.queries import tokenizer_path

TEXTS = [
    None,
    "",
    " ",
    "The cat sat, and the cat slept.",
    "The cat sat, and the cat slept.",
    "  two  spaces \t tab\n\n lines \r\n ",
    "naïve Ünïcödé 日本語 🙂 can't",
    "<|endoftext|> and </s> are plain text here",
    "this ▁ mark doesn't come back",
    "x" * 5000 + " " + "long words and numbers 1234567890 " * 300,
]
PATHS = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def plain_alignment(text: str | None) -> tuple[int, int, list[tuple[int, int]], str]:
    """Tokens of both kinds, linked ids and groups of one text."""
    a_model = Tokenizer.from_file(tokenizer_path(PATHS[0]))
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=tokenizer_path(PATHS[1]))
    if not text or "▁" in text:
        return 0, 0, [], ""
    a = a_model.encode(f" {text}", add_special_tokens=False)
    b = b_model.encode(text)
    byte_of = {letter: byte for byte, letter in alignment.BYTE_LETTERS.items()}
    ends_a, ends_b, at = {}, [], 0
    for i, token in enumerate(a.tokens):
        at += len(bytes(byte_of[c] for c in token))
        ends_a[at] = i
    at = 0
    for piece in map(b_model.id_to_piece, b):
        at += 1 if piece.startswith("<0x") else len(piece.replace("▁", " ").encode())
        ends_b.append(at)
    links, groups, last_a, last_b = [], [], 0, 0
    for j, end in enumerate(ends_b):
        if end in ends_a:
            i = ends_a[end]
            links.append((a.ids[i], b[j]))
            groups.append(",".join(map(str, a.ids[last_a : i + 1])) + "|" + ",".join(map(str, b[last_b : j + 1])))
            last_a, last_b = i + 1, j + 1
    return len(a.ids), len(b), links, ";".join(groups)


def test_alignment_matches_a_plain_merge(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id int, text string, chunk string, n_a int")
    aligned = stored(alignment.align_tokens(docs, *map(tokenizer_path, PATHS)), "aligned")
    got = {r.doc_id: r for r in alignment.link_counts(aligned).collect()}
    plain = [plain_alignment(t) for t in TEXTS]
    counts = Counter(link for _, _, links, _ in plain for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for i, (n_a, n_b, links, groups) in enumerate(plain):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_links, r.groups) == (n_a, n_b, len(links), groups), TEXTS[i]
        assert (r.n_best, r.count_sum) == (sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
    assert alignment.link_counts(stored(alignment.align_tokens(docs.limit(0), *map(tokenizer_path, PATHS)), "aligned")).count() == 0


def test_pointers_may_start_anywhere():
    rng = np.random.default_rng(3)
    ends_a, ends_b = (np.unique(np.append(rng.integers(1, 9000, 2500), 9000)) for _ in range(2))
    same = np.intersect1d(ends_a, ends_b)
    for lane in (9000, 700, 1):
        a, b = alignment.linked_tokens(ends_a, ends_b, np.arange(0, 9000, lane))
        assert (ends_a[a] == same).all() and (ends_b[b] == same).all()


def test_words_are_encoded_once_and_forgotten():
    encoder = alignment.PairEncoder(*map(tokenizer_path, PATHS), max_words=4)
    assert encoder.by_word
    first = [x.tolist() for x in encoder.encode(["one two three"])[0]]
    encoder.encode(["four five six", "y" * 100])
    assert len(encoder.known) <= 4 and [x.tolist() for x in encoder.encode(["one two three"])[0]] == first


def test_a_chunk_is_aligned_in_little_memory():
    """Made-up texts of 3 MB that form one chunk: its slices share one list of pairs and are not held together."""
    texts = ["long words and numbers, again and again " * 1000] * 75
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    align = alignment.Aligner(alignment.pair_encoder(*map(tokenizer_path, PATHS)))
    rows, pairs, links = 0, [], Counter()
    tracemalloc.start()
    for columns in alignment._aligned_slices(align, batch, 7):
        rows += len(columns[0])
        pairs += [p for p in columns[-1].to_pylist() if p is not None]
        links.update(dict(enumerate(np.bincount(columns[-2].flatten().to_numpy()).tolist())))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == len(texts) and len(pairs) == 1
    assert [links[at] for at in range(len(pairs[0]))] == [p["n"] for p in pairs[0]]
    assert peak < 40 << 20
