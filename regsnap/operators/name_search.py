"""Searching names for a text within them, by a stored index of name pieces.

Names are compared in their folded form, so case, accents, white space and
punctuation don't matter.  Every place of a folded name gives a piece of
three characters, fewer at its end.  A name that contains a text has all of
the text's pieces; a text of one or two letters is the start of a piece.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.operators.persons import folded_name

PIECE = 3
#: Parts of the name table, so that a search only reads those that hold its matches.
NAME_BUCKETS = 64
FIELDS = ("razao_social", "nome_fantasia", "nome_socio")


def registry_names(companies: DataFrame, establishments: DataFrame, partners: DataFrame) -> DataFrame:
    """Distinct names of companies, establishments and partners, each with the latest month that has it.

    Returns ``(field, cnpj, name, last_month, folded, key, bucket)``; names
    without a company key, and those that fold to nothing, can't be found and
    are left out.  ``key`` stands for the folded name.
    """
    rows = [
        df.select(F.lit(field).alias("field"), "cnpj", F.col(field).alias("name"), "data_origem_arquivo")
        for df, field in zip((companies, establishments, partners), FIELDS, strict=True)
    ]
    return (
        reduce(DataFrame.unionByName, rows)
        .where(F.col("cnpj").isNotNull() & F.col("name").isNotNull())
        .groupBy("field", "cnpj", "name")
        .agg(F.max("data_origem_arquivo").alias("last_month"))
        .withColumn("folded", folded_name(F.col("name")))
        .where("folded != ''")
        .withColumn("key", F.xxhash64("folded"))
        .withColumn("bucket", F.pmod("key", F.lit(NAME_BUCKETS)).cast("int"))
    )


def name_pieces(folded: DataFrame) -> DataFrame:
    """The different pieces of ``(key, folded)`` rows: ``(piece, key, first)``, ``first`` being a piece's first letter."""
    places = F.sequence(F.lit(1), F.length("folded"))
    pieces = F.array_distinct(F.transform(places, lambda i: F.substring(F.col("folded"), i, F.lit(PIECE))))
    return folded.select(F.explode(pieces).alias("piece"), "key").withColumn("first", F.substring("piece", 1, 1))


def find_names(pieces: DataFrame, names: DataFrame, texts: tuple[str, ...]) -> DataFrame:
    """All names that contain one of ``texts``: ``(search_text, field, cnpj, name, last_month)``.

    Only pieces of the texts are read, and of the names only the parts with a
    name that has them all.  A text that folds to nothing matches nothing.
    """
    spark = names.sparkSession
    asked = spark.createDataFrame([(t,) for t in dict.fromkeys(texts)], "search_text string")
    asked = asked.withColumn("part", folded_name(F.col("search_text"))).where("part != ''").collect()
    wanted = []
    for search_text, part in asked:
        own = {part[i : i + PIECE] for i in range(max(1, len(part) - PIECE + 1))}
        wanted += [(search_text, part, piece, len(own)) for piece in own]
    lengths = {len(piece) for _, _, piece, _ in wanted} or {PIECE}
    starts = F.array_distinct(F.array(*[F.substring("piece", 1, n) for n in sorted(lengths)]))
    short = [F.col("piece").startswith(p) for p in sorted({p for _, _, p, _ in wanted if len(p) < PIECE})]
    listed = F.col("piece").isin(sorted({p for _, _, p, _ in wanted if len(p) == PIECE}))
    found = (
        pieces.where(F.col("first").isin(sorted({p[0] for _, _, p, _ in wanted})) & reduce(lambda a, b: a | b, short, listed))
        .select("key", F.explode(starts).alias("piece"))
        .join(spark.createDataFrame(wanted, "search_text string, part string, piece string, needed int"), "piece")
        .groupBy("search_text", "part", "needed", "key")
        .agg(F.count_distinct("piece").alias("has"))
        .where("has = needed")
        .withColumn("bucket", F.pmod("key", F.lit(NAME_BUCKETS)).cast("int"))
    )
    return (
        names.join(found, ["bucket", "key"])
        .where(F.contains("folded", "part"))  # the pieces may lie apart
        .groupBy("search_text", "field", "cnpj", "name")
        .agg(F.max("last_month").alias("last_month"))
    )
