"""Company-to-company ownership graph: connected groups and ultimate owners.

Both are iterative DataFrame jobs.  Each round is a join with the edge list
and a per-node aggregate; the loop stops when a round changes nothing,
which the driver learns from one scalar count.  Every round's state is
checkpointed (to the session's checkpoint folder) so lineage stays short
and a lost executor only repeats the current round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.operators.frames import reuse
from regsnap.operators.graphs import connected_components
from regsnap.operators.persons import folded_name

COMPANY_DOCUMENT = r"^[0-9]{14}$"


def ownership_edges(partners: DataFrame, month: str) -> DataFrame:
    """Edges (owned, owner) from company partners of one month.

    The owner is the first eight digits of a 14-digit company document.
    """
    return (
        partners.where(
            (F.col("data_origem_arquivo") == F.lit(month).cast("date"))
            & (F.col("tipo_socio") == 1)
            & F.col("cnpj").isNotNull()
            & F.col("documento_socio").rlike(COMPANY_DOCUMENT)
        )
        .select(
            F.col("cnpj").alias("owned"),
            F.substring("documento_socio", 1, 8).cast("bigint").alias("owner"),
        )
        .distinct()
    )


def connected_groups(edges: DataFrame) -> DataFrame:
    """Connected groups of the undirected graph: ``(cnpj, group_id, group_size)``.

    A group is named by its smallest company key; a company that is linked
    only to itself is a group of one.
    """
    nodes = (
        edges.select(F.col("owned").alias("node"))
        .unionByName(edges.select(F.col("owner").alias("node")))
        .distinct()
    )
    roots = connected_components(edges, "owned", "owner")
    labels = nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("cnpj"), F.col("label").alias("group_id"), "group_size"
    )


def ultimate_owners(edges: DataFrame) -> DataFrame:
    """For each owned company: every top owner reachable upwards, with the shortest depth.

    Breadth-first expansion from all companies at once: the frontier holds
    (start, node, depth) pairs first reached in the previous round; pairs
    already reached are dropped, so cycles end the walk and the loop stops
    when a round reaches nothing new.  A top owner is a node without an owner
    of its own.  Rounds equal the longest ownership chain; each joins only
    the new frontier with the edge list, and each round's new pairs are
    checkpointed once and never rewritten.
    """
    e = edges.where(F.col("owned") != F.col("owner")).select("owned", "owner").distinct().checkpoint()
    has_owner = e.select(F.col("owned").alias("node")).distinct()
    frontier = e.select(
        F.col("owned").alias("start"), F.col("owner").alias("node"), F.lit(1).alias("depth")
    ).checkpoint()
    parts = [frontier]
    while True:
        reached = reduce(lambda a, b: a.unionByName(b), parts)
        step = (
            frontier.join(e.withColumnRenamed("owned", "node"), "node")
            .select("start", F.col("owner").alias("node"), (F.col("depth") + 1).alias("depth"))
            .groupBy("start", "node")
            .agg(F.min("depth").alias("depth"))
        )
        new = step.join(reached.select("start", "node"), ["start", "node"], "left_anti").checkpoint()
        if new.limit(1).count() == 0:
            break
        parts.append(new)
        frontier = new
    reached = reduce(lambda a, b: a.unionByName(b), parts)
    tops = reached.join(has_owner, "node", "left_anti")
    return tops.select(F.col("start").alias("cnpj"), F.col("node").alias("ultimate_owner"), F.col("depth").cast("int"))


def foreign_chains(edges: DataFrame, foreign: DataFrame) -> DataFrame:
    """Companies that are ``foreign`` (``cnpj`` rows) or owned by one through any chain: ``(cnpj, depth, foreign_company)``.

    Walks from the foreign companies down to what they own, one link a round.
    A company is kept once, with its shortest way to a foreign one and the
    lowest key at that depth, so circles end the walk.
    """
    links = reuse(edges.where(F.col("owned") != F.col("owner")).select("owned", "owner").distinct())
    start = foreign.where(F.col("cnpj").isNotNull()).select("cnpj").distinct()
    frontier = reuse(start.select("cnpj", F.lit(0).alias("depth"), F.col("cnpj").alias("foreign_company")))
    parts = [frontier]
    while not frontier.isEmpty():
        owned = (
            links.join(frontier, F.col("owner") == F.col("cnpj"))
            .groupBy(F.col("owned").alias("cnpj"))
            .agg(F.first(F.col("depth") + 1).alias("depth"), F.min("foreign_company").alias("foreign_company"))
        )
        frontier = reuse(owned.join(reduce(DataFrame.unionByName, parts).select("cnpj"), "cnpj", "left_anti"))
        parts.append(frontier)
    return reduce(DataFrame.unionByName, parts)


def link_owners(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Each document and name of company partners with the registered company behind it.

    A document that starts with a registered key decides (``matched_by``
    ``document``, with ``name_agrees`` telling whether that company ever had the
    name), else a name that just one company ever had (``name``).  Names are
    compared in folded form.
    """
    owners = (
        partners.where(F.col("tipo_socio") == 1)
        .groupBy("documento_socio", "nome_socio")
        .agg(F.count_distinct("cnpj").alias("companies"))
        .withColumns(
            {
                "folded": F.nullif(folded_name(F.col("nome_socio")), F.lit("")),
                "key": F.when(
                    F.rtrim("documento_socio").rlike(r"^[0-9]{14}\z"), F.substring("documento_socio", 1, 8).cast("bigint")
                ),
            }
        )
    )
    names = reuse(
        companies.where(F.col("cnpj").isNotNull())
        .select(F.col("cnpj").alias("key"), folded_name(F.col("razao_social")).alias("folded"))
        .distinct()
    )
    registered = names.select("key").distinct().withColumn("by_document", F.lit(True))
    agreeing = names.withColumn("agrees", F.lit(True))
    named = names.groupBy("folded").agg(F.count(F.lit(1)).alias("found"), F.min("key").alias("only"))
    by_document, found = F.col("by_document").isNotNull(), F.col("found")
    return (
        owners.join(registered, "key", "left")
        .join(agreeing, ["key", "folded"], "left")
        .join(named, "folded", "left")
        .select(
            "documento_socio",
            "nome_socio",
            F.when(by_document, F.col("key")).when(found == 1, F.col("only")).alias("owner_cnpj"),
            F.when(by_document, "document")
            .when(found == 1, "name")
            .when(found > 1, "ambiguous")
            .otherwise("none")
            .alias("matched_by"),
            F.when(by_document, F.col("agrees").isNotNull()).alias("name_agrees"),
            "companies",
        )
    )
