"""Persons behind partner rows: one person under several spellings, and companies that follow each other."""

from __future__ import annotations

import sys
import unicodedata
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsnap.operators.frames import reuse
from regsnap.operators.graphs import connected_components

PERSON = 2
MASKED_PERSON = r"^\*{3}[0-9]{6}\*{2}\z"
MAX_EDITS = 2
#: Shorter names differ by two letters too easily.
MIN_FUZZY_LENGTH = 6


def _accented_letters() -> tuple[str, str]:
    """Every character that decomposes to an ASCII letter or digit with marks, and that letter or digit."""
    accented, plain = [], []
    for char in map(chr, range(128, sys.maxunicode + 1)):
        base = unicodedata.normalize("NFD", char)[0]
        if base.isascii() and base.isalnum():
            accented.append(char)
            plain.append(base)
    return "".join(accented), "".join(plain)


def folded_name(name: Column) -> Column:
    """A name's ASCII letters and digits in upper case, without accents, punctuation and white space."""
    return F.upper(F.regexp_replace(F.translate(name, *_accented_letters()), "[^A-Za-z0-9]", ""))


def _with_pieces(names: DataFrame, shorter_by: range, shifts: range) -> DataFrame:
    """``names`` with the places in ``folded`` where each third of a somewhat shorter name can be."""
    parts = MAX_EDITS + 1
    places = F.array(*[F.struct(*map(F.lit, x)) for x in product(shorter_by, range(parts), shifts)])
    start, end = (F.floor(F.col("length") * (F.col("part") + i) / parts).cast("int") for i in (0, 1))
    return (
        names.select("*", F.inline(places).alias("less", "part", "shift"))
        .withColumn("length", F.length("folded") - F.col("less"))
        .withColumns({"at": start + F.col("shift"), "size": end - start})
        .where((F.col("at") >= 0) & (F.col("at") + F.col("size") <= F.length("folded")))
        .withColumn("piece", F.col("folded").substr(F.col("at") + 1, F.col("size")))
        .select("documento_socio", "folded", "length", "part", "piece")
    )


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs ``(src, dst)`` of ``(documento_socio, folded)`` rows with one document and at most two edits between.

    Two edits leave one third of the shorter name whole, at most two places
    off in the longer one.  Names that share such a piece meet in a join;
    only those are compared.
    """
    long_enough = names.where(F.length("folded") >= MIN_FUZZY_LENGTH)
    indexed = _with_pieces(long_enough, range(1), range(1)).withColumnRenamed("folded", "a")
    probes = _with_pieces(long_enough, range(MAX_EDITS + 1), range(-MAX_EDITS, MAX_EDITS + 1)).withColumnRenamed("folded", "b")
    return (
        indexed.join(probes, ["documento_socio", "length", "part", "piece"])
        .where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", MAX_EDITS) >= 0))
        .select(_node("documento_socio", "a").alias("src"), _node("documento_socio", "b").alias("dst"))
        .distinct()
    )


def _node(document: str, folded: str) -> Column:
    return F.concat_ws("|", document, folded)


def resolve_persons(partners: DataFrame) -> DataFrame:
    """Each spelling of a person's name under a masked document, with the person's spellings and companies.

    Spellings are one person if they fold to the same letters, or are linked
    by names of at least six letters that differ by two edits at most.  A name
    without any ASCII letter or digit stands for itself.
    """
    document = F.rtrim("documento_socio")
    rows = reuse(
        partners.where((F.col("tipo_socio") == PERSON) & F.col("nome_socio").isNotNull() & document.rlike(MASKED_PERSON))
        .select(document.alias("documento_socio"), "nome_socio", "cnpj")
        .distinct()
    )
    spelled = rows.select("documento_socio", "nome_socio").distinct().withColumn("folded", folded_name(F.col("nome_socio")))
    spelled = reuse(spelled)
    links = similar_names(spelled.where("folded != ''").select("documento_socio", "folded").distinct())
    roots = connected_components(links)
    itself = F.when(F.col("folded") == "", F.concat_ws("| ", "documento_socio", "nome_socio"))
    named = spelled.withColumn("node", F.coalesce(itself, _node("documento_socio", "folded"))).join(roots, "node", "left")
    named = reuse(named.select("documento_socio", "nome_socio", F.coalesce("root", "node").alias("person")))
    spellings = named.groupBy("person").agg(F.min("nome_socio").alias("person_name"), F.count(F.lit(1)).alias("spellings"))
    companies = (
        rows.join(named, ["documento_socio", "nome_socio"]).groupBy("person").agg(F.count_distinct("cnpj").alias("companies"))
    )
    return named.join(spellings, "person").join(companies, "person").select(
        "documento_socio", "nome_socio", "person_name", "spellings", "companies"
    )


def successor_companies(deduped: DataFrame, partners: DataFrame) -> DataFrame:
    """Vanished companies and the later companies that share persons with them.

    The persons of a company's last month are matched with those of other
    companies' first month.  Only companies that vanished, and only those that
    appeared after some company had vanished, take part.
    """
    spans = reuse(
        deduped.groupBy("cnpj").agg(F.min("data_origem_arquivo").alias("first"), F.max("data_origem_arquivo").alias("last"))
    )
    newest, earliest_end = spans.agg(F.max("last"), F.min("last")).first()
    persons = reuse(
        partners.where(
            (F.col("tipo_socio") == PERSON) & F.col("documento_socio").isNotNull() & F.col("nome_socio").isNotNull()
        )
        .select("cnpj", "data_origem_arquivo", "documento_socio", "nome_socio")
        .distinct()
    )
    person = ["documento_socio", "nome_socio"]
    gone = spans.where(F.col("last") < F.lit(newest)).select("cnpj", F.col("last").alias("data_origem_arquivo"))
    new = spans.where(F.col("first") > F.lit(earliest_end)).select("cnpj", F.col("first").alias("data_origem_arquivo"))
    left = persons.join(gone, ["cnpj", "data_origem_arquivo"]).withColumnRenamed("data_origem_arquivo", "last_seen")
    joined = persons.join(new, ["cnpj", "data_origem_arquivo"]).select(
        F.col("cnpj").alias("successor"), F.col("data_origem_arquivo").alias("successor_first_seen"), *person
    )
    return (
        left.join(joined, person)
        .where(F.col("successor_first_seen") > F.col("last_seen"))
        .groupBy("cnpj", "successor", "last_seen", "successor_first_seen")
        .agg(F.count(F.lit(1)).alias("shared_partners"))
    )
