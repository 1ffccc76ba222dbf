"""Benchmark passages in documents, found through a positional inverted index.

The index holds the postings (document, position) of every benchmark word in
the documents.  It is stored once, and both searches read it.

Exact passages: a window is a run of ten words of a benchmark item.  For each
window the two words that are rarest in the corpus are looked up: their
postings, shifted by the word's place in the item, must agree on where the
item would start.  Only such places are then compared word by word, so common
words are never looked up unless a window has nothing rarer.

Near passages: an item's rarest words must lie in the item's order, each close
to where a copy would have it, so words may be changed, put in or left out.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsnap.functions.fields import evaluate_once
from regsnap.llm.common import broadcast_below, stored

#: What separates words once A-Z are lower case: all of ASCII but digits and letters.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Benchmark terms that are sent to every executor; more are joined by a shuffle.
MAX_BROADCAST_TERMS = 2_000_000


def words(text: Column) -> Column:
    """The words of a text as an array, A-Z lower-cased; none for null."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)  # lower() is quick but changes letters beyond A-Z
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, BREAKS), "")


def benchmark_items(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``(item, item_id, item_words)``: what is looked for; items without words are left out.

    Of an item that repeats itself each different window is looked for alone,
    as every place in a repetitive text would otherwise match many of its own.
    """
    found = benchmark.select("item_id", words(F.col("text")).alias("item_words")).where(F.size("item_words") > 0).distinct()
    starts = F.sequence(F.lit(1), F.size("item_words") - window + 1)
    windows = F.transform(starts, lambda i: F.slice("item_words", i, window))
    different = F.when(F.size("item_words") > window, F.array_distinct(windows))
    repeats = F.coalesce(F.size(different) <= F.size("item_words") - window, F.lit(False))
    parts = F.when(repeats, different).otherwise(F.array("item_words"))
    return stored(
        found.select("item_id", F.explode(parts).alias("item_words")).withColumn("item", F.monotonically_increasing_id()),
        "benchmark-items",
    )


def index_words(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The inverted index: ``(term, id, position)`` for each place of a benchmark word in a document, stored."""
    terms = broadcast_below(items.select(F.explode("item_words").alias("term")).distinct(), MAX_BROADCAST_TERMS)
    postings = docs.select(F.col("doc_id").alias("id"), F.posexplode(words(F.col("text"))).alias("position", "term"))
    return stored(postings.join(terms, "term").select("term", "id", "position"), "postings")


def _rated_places(index: DataFrame, items: DataFrame) -> DataFrame:
    """Per item, its places in order, each with its word and how often that is in the documents."""
    places = items.select("item", F.posexplode("item_words").alias("place", "term"))
    counts = index.groupBy("term").count()
    word = F.struct("place", F.coalesce("count", F.lit(0)).alias("n"), "term")
    return (
        places.join(counts, "term", "left")
        .groupBy("item")
        .agg(F.array_sort(F.collect_list(word)).alias("rated"))
        .select("item", F.transform("rated", lambda x: F.struct(x["n"].alias("n"), x["place"].alias("place"), x["term"].alias("term"))).alias("rated"))
    )


def _anchors(index: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """The two rarest words of every window that can occur: ``(term, item, place, needed)``."""
    rated = _rated_places(index, items).withColumn("length", F.least(F.size("rated"), F.lit(window)))
    rarest = F.transform(
        F.sequence(F.lit(1), F.size("rated") - F.col("length") + 1),
        lambda start: F.slice(F.array_sort(F.slice("rated", start, F.col("length"))), 1, 2),
    )
    return (
        rated.select("item", F.explode(rarest).alias("pair"))
        .where(F.col("pair")[0]["n"] > 0)
        .select("item", F.size("pair").alias("needed"), F.explode("pair").alias("x"))
        .groupBy("item", F.col("x.term").alias("term"), F.col("x.place").alias("place"))
        .agg(F.min("needed").alias("needed"))
    )


def _candidates(index: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Per document, the items that may occur and the positions their first word would have."""
    anchors = broadcast_below(stored(_anchors(index, items, window), "anchors"), MAX_BROADCAST_TERMS)
    aligned = (
        index.join(anchors, "term")
        .groupBy("id", "item", (F.col("position") - F.col("place")).alias("shift"))
        .agg(F.count(F.lit(1)).alias("found"), F.min("needed").alias("needed"))
        .where(F.col("found") >= F.col("needed"))
        .groupBy("id", "item")
        .agg(F.collect_list("shift").alias("shifts"))
    )
    return (
        aligned.join(items, "item")
        .groupBy("id")
        .agg(F.collect_list(F.struct("item_id", "item_words", "shifts")).alias("candidates"))
    )


def _matches(doc_words: Column, candidate: Column, shift: Column, window: int) -> Column:
    """The longest runs of words that a document shares with an item at one place, as ``(item_id, start, length)``.

    They lie between neighbouring words that differ, and count from the length of a window.
    """
    item = candidate["item_words"]
    length = F.least(F.size(item), F.lit(window))
    first = F.greatest(F.lit(0), -shift)
    last = F.least(F.size(item), F.size(doc_words) - shift) - 1
    differ = F.filter(F.sequence(first, last), lambda i: F.get(doc_words, i + shift) != F.get(item, i))
    bounds = F.concat(F.array(first - 1), differ, F.array(last + 1))
    runs = F.zip_with(
        F.slice(bounds, 1, F.size(bounds) - 1),
        F.slice(bounds, 2, F.size(bounds) - 1),
        lambda a, b: F.struct(
            candidate["item_id"].alias("item_id"), (a + 1 + shift).alias("start"), (b - a - 1).alias("length")
        ),
    )
    return F.when(last >= first, F.filter(runs, lambda r: r["length"] >= length)).otherwise(F.slice(runs, 1, 0))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Every row of ``docs`` with the benchmark passages it holds.

    Returns ``(doc, n_words, passages)``: the row's own columns as a struct,
    its number of words and an array of ``(item_id, start, length)``, the runs
    of at least ``window`` words that it shares with an item.  An item with
    fewer words must occur whole; an item or a text without words never does.
    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; items with equal ids count each.  Repeated rows and rows
    without an id get their own answer, and no rows give none.
    """
    items = benchmark_items(benchmark, window)
    candidates = _candidates(index_words(docs, items), items, window)
    joined = docs.select(F.struct(*docs.columns).alias("doc")).join(
        candidates, F.col("doc.doc_id").eqNullSafe(F.col("id")), "left"
    )
    # Else a filter on the result would part the text into words again for each word it compares.
    doc_words = evaluate_once(joined.select("doc", "candidates", words(F.col("doc.text")).alias("doc_words")), ("doc", "candidates"))
    passages = F.flatten(
        F.transform(
            "candidates",
            lambda c: F.flatten(F.transform(c["shifts"], lambda shift: _matches(F.col("doc_words"), c, shift, window))),
        )
    )
    found = doc_words.select("doc", F.size("doc_words").cast("bigint").alias("n_words"), passages.alias("passages"))
    return evaluate_once(found, ("doc",))


def hit_words(passages: Column) -> Column:
    """Number of different word positions that the passages cover."""
    spans = F.array_sort(
        F.transform(passages, lambda p: F.struct(p["start"].alias("start"), (p["start"] + p["length"]).alias("end")))
    )
    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
    covered = F.aggregate(
        spans,
        none,
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["upto"]))).alias("n"),
            F.greatest(a["upto"], s["end"]).alias("upto"),
        ),
    )
    return F.coalesce(covered["n"], F.lit(0)).cast("bigint")


def find_near_passages(
    docs: DataFrame, benchmark: DataFrame, rare_words: int = 8, share: float = 0.75, slack: int = 10
) -> DataFrame:
    """Places where a document comes close to a benchmark item without holding its exact words.

    Returns ``(doc_id, item_id, start, length, n_found)``.  Looked for are the
    ``rare_words`` places of an item whose words are rarest in the documents.
    At least ``share`` of them must be there in the item's order, and the
    places at which the item would then start may differ by less than
    ``slack`` words.  Such groups of places are sought in overlapping stretches
    of twice the slack, and each stretch gives at most one row: from its first
    to its last word found.  Documents with one id count as one.
    """
    items = benchmark_items(benchmark, window=1 << 30)
    index = index_words(docs, items)
    rarest = F.slice(F.array_sort("rated"), 1, rare_words)
    sought = (
        _rated_places(index, items)
        .select("item", F.explode(rarest).alias("x"), F.ceil(F.size(rarest) * share).alias("needed"))
        .select("item", "needed", "x.place", "x.term")
    )
    stretch = F.floor((F.col("position") - F.col("place")) / slack)
    word = F.struct("place", "position")
    start = F.struct(F.lit(-1).alias("place"), F.lit(-1).alias("position"), F.lit(0).alias("n"), F.lit(-1).alias("first"))
    in_order = F.aggregate(
        F.array_sort("found"),
        start,
        lambda a, x: F.when(
            (x["place"] > a["place"]) & (x["position"] > a["position"]),
            F.struct(
                x["place"].alias("place"),
                x["position"].alias("position"),
                (a["n"] + 1).alias("n"),
                F.when(a["n"] == 0, x["position"]).otherwise(a["first"]).alias("first"),
            ),
        ).otherwise(a),
    )
    return (
        index.join(broadcast_below(stored(sought, "rare-words"), MAX_BROADCAST_TERMS), "term")
        .withColumn("stretch", F.explode(F.array(stretch, stretch + 1)))
        .groupBy("id", "item", "needed", "stretch")
        .agg(F.collect_set(word).alias("found"))
        .where(F.size("found") >= F.col("needed"))
        .withColumn("run", in_order)
        .where(F.col("run.n") >= F.col("needed"))
        .join(items.select("item", "item_id"), "item")
        .select(
            F.col("id").alias("doc_id"),
            "item_id",
            F.col("run.first").alias("start"),
            (F.col("run.position") - F.col("run.first") + 1).alias("length"),
            F.col("run.n").alias("n_found"),
        )
        .distinct()
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    marked = find_passages(docs, benchmark, window)
    return marked.where(F.coalesce(F.size("passages"), F.lit(0)) <= 0).select("doc.*")
