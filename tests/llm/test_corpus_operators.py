"""Corpus operators against brute-force versions, round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from regsnap.llm import decontamination, licences, mixing, quality, queries, simhash, topk, toxicity, urls
from regsnap.llm.common import fold
from regsnap.llm.encoding import Encoder
from regsnap.llm.token_counts import TokenTree, apply_edits, with_token_trees
from regsnap.llm.token_files import EliasFano, token_corpus

DOCS = "doc_id bigint, text string, source string, fp string, passages int, size string"


def docs(spark, texts, sources=("a",)):
    """Documents numbered from 0, with columns whose names the operators use inside."""
    rows = [(i, t, sources[i % len(sources)], "x", i, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


ODD = [None, "", "  \t\n", "one", "two words", prose(1, 80), prose(1, 80), prose(1, 80) + " end", "É" * 3000 + " word " * 3000]


def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    texts = ODD + [prose(s, 60) + " " + prose(t, 2) for s in range(6) for t in range(8)]
    got = {r.doc_id: r for r in simhash.near_duplicates(docs(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in enumerate(prints)}
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    assert {i: r.component_id for i, r in got.items()} == dict(enumerate(group))


def test_crowded_fingerprints_are_linked_across_blocks(spark):
    base = 0x0123456789ABCDEF
    near = [base ^ (1 << i) ^ (1 << j) for i in range(12) for j in range(i)]
    signed = np.array(near, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(x,) for x in signed], "fp bigint")
    edges = simhash.fingerprint_links(df, 3, block=8).collect()
    from regsnap.operators.graphs import connected_components

    links = spark.createDataFrame([(e.src, e.dst) for e in edges], "src bigint, dst bigint")
    assert {r.root for r in connected_components(links).collect()} == {min(signed)}
    assert connected_components(links).count() == len(near)


def test_one_document_of_each_group_stays(spark):
    kept = simhash.drop_near_duplicates(docs(spark, ODD).union(docs(spark, ODD)))
    assert kept.columns == docs(spark, []).columns
    groups = {r.component_id for r in simhash.near_duplicates(docs(spark, ODD)).collect()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups) and {0, 5} <= groups and not {1, 2, 6} & groups
    assert simhash.drop_near_duplicates(docs(spark, [])).count() == 0


def plain_passages(texts, items, window=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    out = {}
    for i, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for item, item_text in items:
            item_words = split(item_text)
            n = min(window, len(item_words))
            for s in range(len(item_words) - n + 1 if n else 0):
                for at in range(len(words) - n + 1):
                    if words[at : at + n] == item_words[s : s + n]:
                        hit.update(range(at, at + n))
                        found.add(item)
        out[i] = (len(words), len(hit), found)
    return out


def test_passages_match_a_plain_search(spark):
    items = [(1, prose(1, 30)), (2, "Short One"), (3, None), (4, ""), (5, "word " * 12), (1, prose(2, 15)), (6, "É é")]
    texts = ODD + [
        "x " + prose(1, 30)[6:70] + " y, " + prose(2, 15).upper(),
        "a short-one and SHORT ONE",
        prose(1, 9),
        "word. " * 25,
        "É é É",
        "é é",
    ]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.find_passages(docs(spark, texts), benchmark)
    rows = found.select("doc.doc_id", "n_words", decontamination.hit_words(F.col("passages")).alias("hit"), "passages").collect()
    got = {r.doc_id: (r.n_words, r.hit, {p.item_id for p in r.passages or ()}) for r in rows}
    assert got == plain_passages(texts, items)
    clean = decontamination.drop_contaminated(docs(spark, texts), benchmark)
    assert clean.columns == docs(spark, []).columns
    assert {r.doc_id for r in clean.collect()} == {i for i, x in got.items() if not x[1]}
    assert decontamination.drop_contaminated(docs(spark, ODD), benchmark.limit(0)).count() == len(ODD)
    assert decontamination.find_passages(docs(spark, []), benchmark).count() == 0


def test_a_million_equal_words(spark):
    """An item that repeats itself is looked for by its different windows, so that a repetitive text stays linear."""
    benchmark = spark.createDataFrame([(1, "0 " * 100), (2, "0 1 " * 30)], "item_id bigint, text string")
    texts = spark.createDataFrame([(1, "0 " * 1_000_000), (2, "1 0 " * 20 + "x"), (3, "0 " * 9)], "doc_id bigint, text string")
    found = decontamination.find_passages(texts, benchmark)
    items = F.array_sort(F.array_distinct(F.transform("passages", lambda p: p["item_id"])))
    rows = found.select("doc.doc_id", decontamination.hit_words(F.col("passages")), items).collect()
    assert sorted(map(tuple, rows), key=str) == [(1, 1_000_000, [1]), (2, 40, [2]), (3, 0, [])]


def test_near_passages_survive_edits(spark):
    """Changed, added and left-out words; scattered and reversed ones are no passage."""
    item = prose(7, 40).split()
    edited = [w if i % 5 else "changed" for i, w in enumerate(item)]
    texts = [
        " ".join(["before"] * 5 + item + ["after"]),
        " ".join(edited),
        " ".join(item[:10] + ["put", "in"] + item[12:25] + item[27:]),
        " ".join(w for x in item for w in (x, *["far"] * 30)),
        " ".join(reversed(item)),
        " ".join(item[:8]),
        None,
    ]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, ""), (3, prose(8, 40))], "item_id bigint, text string")
    # Words that other documents hold too are the common ones; which eight are rarest then follows from the texts.
    near = decontamination.find_near_passages(docs(spark, texts), benchmark, rare_words=40, share=0.7, slack=6).collect()
    assert {(r.doc_id, r.item_id) for r in near} == {(0, 1), (1, 1), (2, 1)}
    assert max(r.length for r in near if r.doc_id == 0) == 40 and min(r.start for r in near if r.doc_id == 0) == 5
    exact = decontamination.find_passages(docs(spark, texts), benchmark, window=15)
    assert [r.doc_id for r in exact.where(F.size("passages") > 0).select("doc.doc_id").collect()] == [0]
    assert decontamination.find_near_passages(docs(spark, []), benchmark).count() == 0


def plain_targets(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left, target = set(), sum(sizes.values()), {}
    while len(full) < len(names):
        level = left / sum(weight[s] for s in names if s not in full)
        over = {s for s in names if s not in full and level * weight[s] > most * sizes[s]}
        if not over:
            break
        full |= over
        left -= sum(most * sizes[s] for s in over)
    return {s: most * sizes[s] if s in full else level * weight[s] for s in names}


def test_mix_comes_near_its_targets(spark):
    sources = ["b", "a", None, "é", "Z", "b", "b", "b", "b", "b", "b"]
    df = docs(spark, ODD[:5] + [prose(i, 1 + i * 7 % 90) for i in range(600)], sources)
    rows = mixing.mix_sources(df).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.source] += r["size"]
    targets = plain_targets(dict(sizes))
    taken = Counter()
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source]) and 0 <= r.copies <= 3
        taken[r.source] += r["size"] * r.copies
    assert all(abs(taken[s] - t) <= 0.02 * t + 5 for s, t in targets.items())
    copies = Counter({r.doc_id: r.copies for r in rows})
    mixed = mixing.mixed_documents(df)
    assert mixed.columns == df.columns and Counter(r.doc_id for r in mixed.collect()) == +copies
    assert mixing.mix_sources(docs(spark, [])).count() == 0
    assert mixing.mixed_documents(docs(spark, [None, ""])).count() == 2


def test_empty_documents_are_never_taken_more_often_than_others(spark):
    """A small source beside a large one is at its limit of three copies, and so are its empty documents."""
    texts = [prose(0, 40) + " end", "", None, *(prose(i, 400) for i in range(1, 9))]
    sources = ["small"] * 3 + ["large"] * 8
    df = spark.createDataFrame(list(zip(range(len(texts)), texts, sources)), "doc_id int, text string, source string")
    rows = {r.doc_id: r for r in mixing.mix_sources(df).collect()}
    assert rows[0].target == 3 * rows[0].source_size
    assert [rows[i].copies for i in range(3)] == [3, 3, 3] and max(r.copies for r in rows.values()) == 3


def test_mix_leaves_no_document_that_fits(spark):
    rng = random.Random(2)
    texts = ["w " * (rng.randrange(1500, 4000) if rng.random() < 0.2 else rng.randrange(20, 400)) for _ in range(400)]
    rows = mixing.mix_sources(docs(spark, texts, list("abcdefgh"))).collect()
    for source in "abcdefgh":
        of = [r for r in rows if r.source == source]
        gap = of[0].target - sum(r["size"] * r.copies for r in of)
        whole = int(of[0].target // of[0].source_size)
        assert [r["size"] for r in of if r.copies == whole and r["size"] <= gap] == []


@pytest.mark.parametrize("values", [[0], [0, 0, 7], [0, 1 << 40], list(np.cumsum(np.arange(3000) % 701))])
def test_elias_fano_returns_every_value(values):
    coded = EliasFano.of(np.array(values))
    assert coded.all().tolist() == values and [coded.get(i) for i in range(len(values))] == values
    assert sum(map(len, coded.parts())) < len(values) * 2 + 24


def test_token_files_hold_what_the_tokenizer_returns(spark):
    import zlib

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    texts = [*ODD, "don't <|endoftext|> 12ab, é\u0301x\x1cy ſ İ ΑΣ.", "a\u00a0b c-d_e 's x's", "end<|endoftext|>", "İ. İ!"]
    got, start = {r.doc_id: r for r in token_corpus(docs(spark, texts), queries.tokenizer_path()).collect()}, 0
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert token_corpus(docs(spark, []), queries.tokenizer_path()).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_follow_edits(name):
    encode, rng = Encoder(queries.tokenizer_path(name)), random.Random(3)
    for text in [x or "" for x in ODD]:
        tree = TokenTree.of(text, encode)
        for _ in range(8):
            new = rng.choice(["", " ", "x", "ab cd", " y" * 200])
            text, _ = tree.edit(text, rng.randrange(len(text) + 2), rng.choice([0, 1, 60, 900]), new, encode)
            assert (tree.chars[1], tree.tokens[1]) == (len(text), len(encode._whole(text)))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_an_edit_encodes_a_small_part_of_a_long_text(name):
    encode, rng, text = Encoder(queries.tokenizer_path(name)), random.Random(4), prose(4, 5000)
    tree = TokenTree.of(text, encode)
    for _ in range(20):
        text, encoded = tree.edit(text, rng.randrange(len(text)), rng.choice([0, 1, 7]), rng.choice(["", " ", "It's", " a b"]), encode)
        assert encoded < 1000
    assert (tree.chars[1], tree.tokens[1]) == (len(text), len(encode._whole(text)))


def test_edits_apply_to_rows(spark):
    edits = F.expr("if(doc_id = 1, null, array(struct(0 as start, 3 as length, 'new words' as replacement)))")
    trees = with_token_trees(docs(spark, ODD), queries.tokenizer_path()).withColumn("edits", edits)
    rows = {r.doc_id: r for r in apply_edits(trees, queries.tokenizer_path()).collect()}
    assert rows[0].text == rows[3].text == "new words" and rows[0].n_tokens == 2 and rows[1].n_tokens == 0
    assert rows[8].encoded_chars < len(rows[8].text)


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(5)
    centers = rng.integers(-900, 900, (6, 8))
    points = [(int(i), (centers[i % 6] + rng.integers(-9, 9, 8)).tolist()) for i in range(900)]
    points += [(1000 + i, [100] * 8) for i in range(200)] + [(5000, None), (5050, [None] * 8), (None, [1] * 8), (5100, []), (5101, [900])]
    df = spark.createDataFrame(points, "vec_id bigint, vector array<bigint>")
    got = topk.top_k(df, df.where("vec_id % 50 = 0"), 10, candidate_block=300, query_block=10).collect()
    usable = [(i, v + [0] * (8 - len(v))) for i, v in points if i is not None and v is not None and None not in v]
    want = []
    for q, v in usable:
        if q % 50 == 0:
            best = sorted((-int(np.dot(v, w)), i) for i, w in usable if i != q)[:10]
            want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert topk.top_k(df.limit(0), df.limit(0)).count() == 0


def test_couples_of_centers_that_cannot_win_are_never_sent(spark):
    rng = np.random.default_rng(6)
    clusters = np.eye(12, dtype=int) * 900
    points = [(i, (clusters[i % 12] + rng.integers(-20, 20, 12)).tolist()) for i in range(2400)]
    df = spark.createDataFrame(points, "vec_id bigint, vector array<bigint>")
    vectors, asked = topk.deal(df, 2400, 12, 150), topk.deal(df.where("vec_id % 7 = 0"), 343, 12, 20)
    _, couples = topk.promising_couples(asked, vectors, 10)
    assert 0 < len(couples) < len(vectors.centers) * len(asked.centers) / 4


def test_urls_follow_rules_then_the_model(spark):
    rows = ["https://WWW.a.Net/x?q", "http://a.net", "ftp://example.net/en/1", "http://b.org/fr/#x", "no url", None, "",
            "http://casino-slots.example.org/win", "http://www.town-library.example.org/en/12", "x://h/a?b://c.net/"]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id bigint, url string")
    got = [tuple(r)[1:5] for r in urls.judge_urls(pages, queries.URL_RULES).orderBy("page_id").collect()]
    assert got[:7] == [
        ("www.a.net", "/x", "net/", "block"), ("a.net", "", None, "allow"), ("example.net", "/en/1", "example.net/en/", "allow"),
        ("b.org", "/fr/", "org/fr/", "allow"), *[("", "", None, "allow")] * 3,
    ]
    assert [g[3] for g in got[7:9]] == ["block", "allow"] and got[9][:2] == ("h", "/a")


def test_url_model_holds_on_urls_it_did_not_learn_from():
    rows, right = urls.labelled_urls(), 0
    for fold_ in range(4):
        weights = urls.fit([r for i, r in enumerate(rows) if i % 4 != fold_])
        held_out = [r for i, r in enumerate(rows) if i % 4 == fold_]
        right += sum((urls.probability(urls.grams(h, p), weights) >= 0.5) == y for h, p, y in held_out)
    assert right / len(rows) > 0.75


def test_licences_are_found_in_any_form(spark):
    mit = dict(licences.LICENCES[:1])["MIT"]
    texts = [None, "", mit, "Copyright (c) 2020 Someone\n\n" + mit.lower().replace(" ", "\n  "), mit + " more",
             "Some prose.\n  released under the MIT licence!\nMore."]
    rows = {r.doc_id: (r.licence, r.notices) for r in licences.scan_licences(docs(spark, texts)).collect()}
    assert rows == {0: (None, []), 1: (None, []), 2: ("MIT", []), 3: ("MIT", []), 4: (None, []), 5: (None, ["MIT"])}


def test_long_licences_titles_and_reserved_rights(spark):
    known = {name: text for name, text in reversed(licences.LICENCES)}
    texts = {
        "BSD-3-Clause": "BSD 3-Clause License\n\nCopyright (c) 2020, Someone\nAll rights reserved.\n\n" + known["BSD-3-Clause"],
        "BSD-2-Clause": "Copyright 2020 Someone. All rights reserved.\n" + known["BSD-2-Clause"],
        "Apache-2.0": known["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Someone"),
        **{name: known[name] for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0")},
    }
    prose_with_notice = ["Some prose.\nAll rights reserved.", "Some prose.\n© 2020 Someone. All rights reserved.", "All rights reserved."]
    rows = licences.scan_licences(docs(spark, [*texts.values(), *prose_with_notice])).orderBy("doc_id").collect()
    assert [r.licence for r in rows] == [*texts, None, None, "All-Rights-Reserved"]
    assert [r.notices for r in rows] == [[]] * len(texts) + [["All-Rights-Reserved"]] * 3


def test_clauses_weigh_insults_by_their_use():
    grammar = toxicity.Grammar({"idiot": 4.0}, {"kill": 4.0}, -2.0)
    score = lambda text: toxicity.score_text(text, grammar.compiled(), grammar.bias)[0]
    assert score("You are an idiot.") > score("An idiot.") > score("They said: an idiot") > score("clean") == score(None)
    assert score("this is not an idiot") < score("this is an idiot")
    assert score("I will kill you") > 0.5 > score("kill the process") == score("")


CLEAN = [  # made-up sentences
    "The trash is collected on Monday.", "She is taking the trash out.", "He was a clown in a circus.", "The loser shakes hands.",
    "The storm destroyed their homes.", "The frost killed them.", "Smoking can kill you.", "Crush your tablets first.",
]


def test_ordinary_uses_of_toxic_words_stay_clean(spark):
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(340)], "doc_id bigint, toxic int")
    # Made-up examples: "idiot" only in toxic texts, "trash" in many clean ones.
    texts = [prose(i, 20) + (" you idiot" if i < 40 else " trash for you" if i % 2 else " you") for i in range(340)]
    grammar = toxicity.learn_grammar(docs(spark, texts), labels)
    assert grammar.insults["trash"] < 1 < toxicity.BUILT_IN_WEIGHT <= grammar.insults["idiot"]
    for g in (grammar, toxicity.Grammar(dict.fromkeys(toxicity.INSULTS, 4.8), dict.fromkeys(toxicity.THREATS, 4.0), -2.6)):
        score = lambda text, g=g: toxicity.score_text(text, g.compiled(), g.bias)[0]
        assert [t for t in CLEAN if score(t) >= 0.5 or score(prose(1, 3000) + ". " + t) >= 0.5] == []
        assert min(map(score, ["You are such an idiot.", "You're an idiot", "I will kill you"])) > 0.5


@pytest.mark.parametrize("label", ["toxic", "quality"])
def test_held_out_documents_are_told_apart(spark, sf_medium, label):
    documents, labels = (spark.read.parquet(os.path.join(sf_medium, f"{t}.parquet")) for t in ("documents", "labels"))
    query = queries.toxic_documents if label == "toxic" else queries.document_quality
    got = query(spark, sf_medium)
    assert got.count() == documents.count() and got.where("score < 0 or score > 1 or score is null").count() == 0
    rows = got.join(labels, "doc_id").where("held_out").select(label, "predicted").collect()
    assert np.mean([r[0] == r[1] for r in rows]) > 0.93


def test_scores_exist_for_odd_texts_and_without_labels(spark):
    none = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    df = docs(spark, ODD)
    assert toxicity.score_toxicity(df, toxicity.learn_grammar(df, none)).where("score < 0.5").count() == len(ODD)
    assert quality.score_quality(df, quality.learn_quality(df, none)).count() == len(ODD)
    assert df.select(fold("doc_id", 5).alias("f")).where("f between 0 and 4").count() == len(ODD)


def test_pipeline_keeps_columns_until_the_last_stage(spark, sf_small):
    import corpus_pipeline

    kept = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    columns = kept.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, sf_small)
        assert after.columns == columns, name
        assert after.count() > 0 and after.select("doc_id").distinct().count() <= kept.select("doc_id").distinct().count()
        kept = after.checkpoint()
    assert corpus_pipeline.run(spark, sf_small).count() == kept.count()


def test_toxic_rows_go_whatever_their_ids(spark):
    """Made-up rows: one without an id, and a clean one that shares its id with a toxic one."""
    grammar = toxicity.Grammar({"idiot": 4.0}, {}, -2.0)
    rows = [(1, "You are such an idiot, you idiot."), (1, "A quiet day."), (None, "You are such an idiot, you idiot."), (2, None)]
    df = spark.createDataFrame([(*r, "x", 0.5) for r in rows], "doc_id int, text string, doc string, score double")
    kept = toxicity.drop_toxic(df, grammar)
    assert kept.columns == df.columns and sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "A quiet day."), (2, None)]
