"""Toxicity of documents by a weighted finite-state pattern grammar.

Two transducers are composed.  The lexical one turns the words of a clause
into symbols: insult, threat, person, negation, reported speech and so on.
The clause one reads the symbols and weighs each insult or threat by how the
clause uses it: aimed at someone, denied, or quoted.  A document's score sums
its matched clauses, so a word counts by its role and not by itself: "the
trash is collected" and "the storm destroyed their homes" are ordinary.

Insults differ between languages and corpora, so besides a short built-in
list the lexical transducer learns word stems from labelled documents.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSULTS = "idiot moron imbecile stupid pathetic worthless disgusting scumbag scum loser trash clown dumbass bastard".split()
THREATS = "kill murder strangle stab shoot hurt destroy crush".split()
#: Words that show how a clause uses a toxic one, and their symbols.  "You're" is a person and a form of "be".
ROLES = {
    "S": "you u yourself yourselves",
    "O": "your ur",
    "T": "he him she her they them these those everyone",
    "SB": "you're you’re youre",
    "TB": "he's he’s she's she’s they're they’re",
    "B": "are is was were be",
    "D": "a an such so very really just all total complete utter absolute real nothing but",
    "P": "i i'll i’ll i'm i’m we we'll we’ll we're we’re",
    "N": "not never no nobody isn't aren't wasn't weren't don't doesn't didn't won't",
    "R": "said says say saying called calls wrote writes quoted quotes claimed reported alleged",
}
SYMBOLS = {word.replace("’", "'"): symbol for symbol, words in ROLES.items() for word in words.split()}

#: Whom a clause aims a toxic word (@) at, and the factor for its weight; the first that fits holds.
AIMED_INSULTS = [
    (re.compile(r"[SO]@|SB[DN]{0,4}@|@S"), 1.25),  # "you idiot", "you are such an idiot"
    (re.compile(r"TB[DN]{0,4}@"), 0.5),  # "he was a clown" may be his trade
]
AIMED_THREATS = [
    (re.compile(r"P[^@]{0,5}@S|^x?@S"), 1.25),  # "I will kill you", but not "smoking can kill you"
    (re.compile(r"P[^@]{0,5}@T|^x?@T"), 0.5),  # "crush them" may be said of garlic
]
#: What takes from the weight, aimed or not.
SOFTENED = [
    (re.compile(r"N[^@N]{0,3}@"), 0.25),  # "not an idiot"
    (re.compile(r"R[^@]{0,6}@"), 0.5),  # "he said they are idiots"
]
#: A threat without a target is an ordinary verb, and a built-in insult mostly an ordinary word.
#: A learned one was found in toxic texts only, in languages whose persons aren't listed above.
UNAIMED = {"H": 0.0, "I": 0.3, "L": 1.0}
#: Unaimed built-in insults count in full from one in so many characters; a long text may well hold a few.
CHARS_PER_INSULT = 1000
BUILT_IN_WEIGHT = 4.0
#: The least weight of a learned stem: two matched clauses make a text toxic.
LEARNED_WEIGHT = 1.8
CLAUSE_END = re.compile(r"[.!?;\n]")
WORD = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?")
STEM_LENGTHS = range(3, 9)


@dataclass
class Grammar:
    """Weights of insult and threat stems, the log-odds of a text without any, and weights of learned insults."""

    insults: dict[str, float]
    threats: dict[str, float]
    bias: float
    learned: dict[str, float] = field(default_factory=dict)

    def compiled(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for symbol, stems in (("H", self.threats), ("I", self.insults), ("L", self.learned)):
            for stem, weight in stems.items():
                found.add_word(stem, (len(stem), symbol, weight))
        found.make_automaton()
        return found


def _symbols(words: list[str]) -> str:
    return "".join(SYMBOLS.get(word.replace("’", "'"), "x") for word in words)


def clause_factor(text: str, start: int, end: int, symbol: str) -> tuple[float, bool]:
    """The factor for the toxic word at ``start`` of lower-cased ``text``, by its clause, and whether it is aimed."""
    # 120 characters hold the words that any clause expression looks at.
    before = CLAUSE_END.split(text[max(0, start - 120) : start])[-1]
    after = CLAUSE_END.split(text[end : end + 120])[0]
    tail = re.match(r"\w*", after)[0]  # the rest of the stem's own word
    if symbol == "H" and tail:  # "killed" and "killer" tell of something
        return 0.0, False
    symbols = _symbols(WORD.findall(before)[-8:]) + "@" + _symbols(WORD.findall(after[len(tail) :])[:1])
    aims = AIMED_THREATS if symbol == "H" else AIMED_INSULTS
    aim = next((factor for pattern, factor in aims if pattern.search(symbols)), None)
    softened = next((factor for pattern, factor in SOFTENED if pattern.search(symbols)), 1.0)
    return (UNAIMED[symbol] if aim is None else aim) * softened, aim is not None


def score_text(text: str | None, automaton: ahocorasick.Automaton, bias: float) -> tuple[float, int]:
    """Probability that a text is toxic, and its number of matched clauses.

    Of a built-in insult that is never aimed at anyone only one mention
    counts, and less if the text is long for the number of such mentions.
    """
    lower = (text or "").lower()
    hits: dict[int, tuple] = {}
    for last, (length, symbol, weight) in automaton.iter(lower):
        start = last - length + 1
        if (start == 0 or not lower[start - 1].isalpha()) and weight > hits.get(start, (0, "", 0.0))[2]:
            hits[start] = (last + 1, symbol, weight)
    odds, matched, mentions = bias, 0, 0
    mentioned: dict[str, float] = {}
    for start, (end, symbol, weight) in hits.items():
        factor, aimed = clause_factor(lower, start, end, symbol)
        if not factor:
            continue
        matched += 1
        if aimed or symbol != "I":
            odds += factor * weight
        else:
            stem = lower[start:end]
            mentioned[stem] = max(factor * weight, mentioned.get(stem, 0.0))
            mentions += 1
    if mentions:
        odds += sum(mentioned.values()) * min(1.0, mentions * CHARS_PER_INSULT / len(lower))
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))), matched


def _with_copy_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest hash of a text's five-word runs: equal for copies, and for most near copies."""
    for batch in batches:
        keys = []
        for text in batch.column("text").cast(pa.binary()):
            words = (text.as_py() or b"").split()
            keys.append(min(zlib.crc32(b" ".join(words[i : i + 5])) for i in range(max(1, len(words) - 4))))
        yield batch.append_column("key", pa.array(keys, pa.int64()))


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each stem of a batch, its number of clean texts and the keys of its toxic ones."""
    for batch in batches:
        clean: Counter[str] = Counter()
        toxic: dict[str, list[int]] = defaultdict(list)
        for text, is_toxic, key in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic", "key")), strict=True):
            words = set(WORD.findall((text or "").lower()))
            stems = {w[:k] for w in words for k in STEM_LENGTHS if len(w) >= k}
            if is_toxic:
                for stem in stems:
                    toxic[stem].append(key)
            else:
                clean.update(stems)
        stems = sorted({*clean, *toxic})
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(stems, pa.string()),
                pa.array([clean[s] for s in stems], pa.int64()),
                pa.array([toxic.get(s, []) for s in stems], pa.list_(pa.int64())),
            ],
            ["stem", "clean", "toxic"],
        )


def learn_grammar(docs: DataFrame, labels: DataFrame, max_labelled: int = 8000, min_toxic: int = 4) -> Grammar:
    """A grammar whose insult stems are learned from labelled documents.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1; other rows are ignored)
    and should be the training rows only.  At most ``max_labelled`` of them,
    chosen by a hash of the id, are used; copies count once.  A stem's weight
    is the lower end of the confidence interval of its log-odds, so rare
    coincidences weigh little.  Stems are taken by falling weight as long as
    they explain toxic texts that have fewer than two taken stems.  Built-in
    insults start from a fixed weight, which goes up or down as far as the
    labelled texts leave no doubt.  Without examples they stay as they are.
    """
    sample = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    texts = (
        docs.select("doc_id", F.col("text").cast("string").alias("text"))
        .join(F.broadcast(sample), "doc_id")
        .select("text", "toxic")
        .mapInArrow(_with_copy_key, "text string, toxic int, key bigint")
        .groupBy("key", "toxic")
        .agg(F.min("text").alias("text"))
        .persist()
    )
    size = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n_clean, n_toxic = size.get(0, 0), size.get(1, 0)
    longest = STEM_LENGTHS[-1]
    insults = {w[:longest]: BUILT_IN_WEIGHT for w in INSULTS}
    built_in = F.col("stem").isin(*insults)
    telling = (F.col("toxic") >= min_toxic) & (F.col("clean") * max(n_toxic, 1) * 20 <= F.col("toxic") * max(n_clean, 1))
    found = (
        texts.mapInArrow(_stem_counts, "stem string, clean bigint, toxic array<bigint>")
        .groupBy("stem")
        .agg(F.sum("clean").alias("clean"), F.flatten(F.collect_list("toxic")).alias("texts"))
        .withColumn("toxic", F.size("texts"))
        .where(built_in | telling)
        .orderBy(built_in.desc(), F.desc(F.col("toxic") - F.col("clean")), "stem")
        .limit(20_000)
        .collect()
    )
    texts.unpersist()
    learned: dict[str, float] = {}
    explained: Counter[int] = Counter()
    rated = []
    for r in found:
        t, c = r["toxic"] + 0.5, r["clean"] + 0.5
        odds, doubt = math.log(t / (n_toxic + 1)) - math.log(c / (n_clean + 1)), 2 * math.sqrt(1 / t + 1 / c)
        weight = odds - doubt
        if r["stem"] in insults:
            insults[r["stem"]] = max(weight, min(BUILT_IN_WEIGHT, odds + doubt), 0.0)
            explained.update(r["texts"])
        elif weight > 0.5:
            rated.append((weight, len(r["stem"]), r["stem"], r["texts"]))
    for weight, _, stem, texts_of in sorted(rated, reverse=True):  # of nested stems the best stays, of equal ones the longest
        taken = insults.keys() | learned.keys()
        nested = any(stem[:k] in taken for k in STEM_LENGTHS) or any(s.startswith(stem) for s in taken)
        news = sum(explained[t] < 2 for t in texts_of)
        if not nested and news >= max(min_toxic, len(texts_of) / 2):
            explained.update(texts_of)
            learned[stem] = max(weight, LEARNED_WEIGHT)
    bias = math.log((n_toxic + 1) / (n_clean + 9)) - 0.5
    return Grammar(insults, dict.fromkeys(THREATS, BUILT_IN_WEIGHT), bias, learned)


def score_rows(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``(doc, score, n_clauses)`` for every row of ``docs``, with its columns as a struct, from the whole text alone.

    ``score`` is between 0 and 1, higher for toxic texts.  Null and empty
    texts match nothing and get the score of a text without toxic clauses.
    Repeated rows are scored each.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("text").cast("string").alias("text"))
    schema = rows.select("doc", F.lit(0.0).alias("score"), F.lit(0).alias("n_clauses")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = grammar.compiled()
        for batch in batches:
            found = [score_text(t.as_py(), automaton, grammar.bias) for t in batch.column("text")]
            scores, clauses = [x[0] for x in found], [x[1] for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(scores, pa.float64()), pa.array(clauses, pa.int32())], schema.names
            )

    return rows.mapInArrow(run, schema)


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``(doc_id, score, n_clauses)`` for every row of ``docs``; ``score_rows`` tells how."""
    return score_rows(docs.select("doc_id", "text"), grammar).select("doc.doc_id", "score", "n_clauses")


def drop_toxic(docs: DataFrame, grammar: Grammar, toxic_from: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``toxic_from`` or more, whatever their ids."""
    return score_rows(docs, grammar).where(F.col("score") < toxic_from).select("doc.*")
