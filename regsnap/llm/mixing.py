"""Mixing the documents of several sources to target weights.

A source's words are taken by whole documents, each up to a few times.
Documents are in the order of a hash of their id, which is never sorted:
word counts are summed by source and hash bucket, the bucket in which the
budget ends is found, and only that bucket is summed again more finely.
The result is one hash threshold per source, and a filter applies it.  What
is left of the budget, less than the document that didn't fit, is filled
with a few single documents behind the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regsnap.llm.common import broadcast_below, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Three levels of 4096 buckets each.
BUCKET_BITS, LEVELS = 12, 3
HASH_BITS = BUCKET_BITS * LEVELS
MAX_BROADCAST_SOURCES = 100_000
#: Documents of each magnitude that may fill a gap.
FILLERS = 64


def n_words(text: Column) -> Column:
    """Words of a text, parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("bigint")


def place(doc_id: Column) -> Column:
    """A document's place in the order in which its source is taken: the top bits of its id's hash."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Words to take of each source: ``(source, source_size, target)``.

    ``sizes`` holds ``(source, size)`` rows.  Sources in code-point order,
    null last, get ``weights`` in turn and share all words.  A target stops
    at ``max_repeats`` times its source's size; what it can't take goes to
    the others by weight.  So there is one level at which each target is the
    smaller of its bound and level times weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    every = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    rated = totals.select("source", "source_size", F.array(*map(F.lit, weights))[turn].alias("weight")).withColumns(
        {"bound": F.col("source_size") * max_repeats, "full_at": F.col("source_size") * max_repeats / F.col("weight")}
    )
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # The level if this source and all that fill up later stay below their bounds.
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("bound").over(before), F.lit(0))) / F.sum(
        "weight"
    ).over(onwards)
    return (
        rated.withColumn("level", level)
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(every)["level"])
        .select(
            "source",
            "source_size",
            F.least(F.col("bound").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))).alias("target"),
        )
    )


def _with_rules(rows: DataFrame, rules: DataFrame, few: bool | None = None) -> DataFrame:
    """``rows`` with their source's rule; ``few`` tells whether the rules can be broadcast, if that is known."""
    rules = rules.withColumnRenamed("source", "_source")
    if few is None:
        rules = broadcast_below(rules, MAX_BROADCAST_SOURCES)
    elif few:
        rules = F.broadcast(rules)
    return rows.join(rules, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _threshold(rows: DataFrame, rules: DataFrame, few: bool) -> DataFrame:
    """``rules`` with the hash threshold up to which each source's documents fit into what is left of its budget."""
    state = rules.withColumn("low", F.lit(0).cast("bigint"))
    for level in range(LEVELS):
        bits = HASH_BITS - (level + 1) * BUCKET_BITS
        open_ = _with_rules(rows, state, few).where(
            F.col("place").between(F.col("low"), F.col("low") + (1 << (bits + BUCKET_BITS)) - 1)
        )
        buckets = open_.groupBy("source", F.shiftright(F.col("place") - F.col("low"), bits).alias("bucket"), "left").agg(
            F.sum("size").alias("size")
        )
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        fits = F.col("upto") <= F.col("left")
        found = (
            buckets.withColumn("upto", upto)
            .groupBy(F.col("source").alias("_source"))
            .agg(
                F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0)).alias("taken"),
                F.coalesce(F.min(F.when(~fits, F.col("bucket"))), F.lit(1 << BUCKET_BITS)).alias("bucket"),
            )
        )
        none_fits = 0 if level else 1 << BUCKET_BITS
        state = stored(
            state.join(found, F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumns(
                {
                    "left": F.col("left") - F.coalesce("taken", F.lit(0)),
                    "low": F.col("low") + F.shiftleft(F.coalesce("bucket", F.lit(none_fits)), bits),
                }
            )
            .drop("_source", "taken", "bucket"),
            "mix-state",
        )
    return state.withColumnRenamed("low", "threshold")


def _gap_fillers(rows: DataFrame, rules: DataFrame, few: bool) -> DataFrame:
    """``(source, singles)``: places of documents behind the threshold that fill what is left of the budget.

    Of each size between two powers of 2, the ``FILLERS`` smallest documents
    are looked at, from large to small, and taken if they fit.  The gap is less
    than one document, so it seldom takes more of one magnitude.
    The smallest document left is taken if that comes nearer the target.
    """
    of_size = Window.partitionBy("source", "magnitude").orderBy("size", "place")
    candidates = (
        _with_rules(rows, rules, few)
        .where((F.col("place") >= F.col("threshold")) & (F.col("size") > 0) & (F.col("size") < 2 * F.col("left")))
        .select("source", "size", "place", "left", F.floor(F.log2("size")).alias("magnitude"))
        .withColumn("nth", F.dense_rank().over(of_size))  # repeated rows share a place, and are taken together
        .where(F.col("nth") <= FILLERS)
        .groupBy("source", "place", "left")
        .agg(F.sum("size").alias("size"))
        .groupBy("source", "left")
        .agg(F.sort_array(F.collect_list(F.struct("size", "place")), asc=False).alias("found"))
    )
    start = F.struct(F.col("left"), F.array().cast("array<bigint>").alias("singles"))
    filled = F.aggregate(
        "found",
        start,
        lambda a, x: F.when(
            x["size"] <= a["left"],
            F.struct((a["left"] - x["size"]).alias("left"), F.array_append(a["singles"], x["place"]).alias("singles")),
        ).otherwise(a),
    )
    nearer = F.filter(
        "found", lambda x: ~F.array_contains(F.col("filled.singles"), x["place"]) & (x["size"] < 2 * F.col("filled.left"))
    )
    last = F.transform(F.slice(F.reverse(nearer), 1, 1), lambda x: x["place"])
    return candidates.withColumn("filled", filled).select(
        F.col("source").alias("_source"), F.concat("filled.singles", last).alias("singles")
    )


def mixing_rules(rows: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """How often to take each source's documents, from ``(source, size, place)`` rows.

    A source is taken whole (``repeats``) as often as its target allows.  The
    rest is taken up to a hash ``threshold``, and ``singles`` behind it fill
    the gap.  The number of jobs is the same for any data.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rules = source_targets(rows, weights, max_repeats).withColumn("repeats", whole.cast("int"))
    rules = stored(rules.withColumn("left", F.col("target") - F.col("repeats") * F.col("source_size")), "mix-targets")
    few = rules.count() <= MAX_BROADCAST_SOURCES
    rules = _threshold(rows, rules, few)
    rules = rules.join(_gap_fillers(rows, rules, few), F.col("source").eqNullSafe(F.col("_source")), "left")
    singles = F.coalesce("singles", F.array().cast("array<bigint>"))
    return stored(rules.withColumn("singles", singles).drop("_source", "left"), "mix-rules")


def copies() -> Column:
    """How often a row joined with its source's rule is taken.

    An empty document costs nothing and is taken as often as its source is taken whole, or once.
    """
    once_more = (F.col("place") < F.col("threshold")) | F.array_contains("singles", F.col("place"))
    return F.when(F.col("size") > 0, F.col("repeats") + once_more.cast("int")).otherwise(F.greatest("repeats", F.lit(1)))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """How many words the mix takes of every document.

    Returns ``(doc_id, source, size, source_size, target, copies)`` for every
    row of ``docs``; the mix holds each document ``copies`` times, between 0
    and ``max_repeats``.  Null and empty texts have size 0 and cost nothing;
    documents without a source form a source of their own.  Repeated rows are taken or left
    together.  Reruns give the same result.
    """
    sizes = stored(
        docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), place(F.col("doc_id")).alias("place")),
        "document-sizes",
    )
    return _with_rules(sizes, mixing_rules(sizes, weights, max_repeats)).select(
        "doc_id", "source", "size", "source_size", "target", copies().alias("copies")
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes it."""
    rows = docs.select(
        F.struct(*docs.columns).alias("doc"),
        "source",
        n_words(F.col("text")).alias("size"),
        place(F.col("doc_id")).alias("place"),
    )
    rules = mixing_rules(stored(rows.select("source", "size", "place"), "document-sizes"), weights, max_repeats)
    return (
        _with_rules(rows, rules)
        .select("doc", F.explode(F.array_repeat(F.lit(0), copies())).alias("copy"))
        .select("doc.*")
    )
