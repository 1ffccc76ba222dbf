"""Persons under several spellings, and tenures that new files extend."""

from __future__ import annotations

import tempfile
import unicodedata
from collections import defaultdict

from pyspark.sql import functions as F

from regsnap.operators import persons
from regsnap.plans import context as ctx


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def fold(name: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", name) if c.isascii() and c.isalnum()).upper()


def expected_persons(rows: set[tuple]) -> set[tuple]:
    """Every pair of names under a document compared."""
    companies = defaultdict(set)
    for document, name, cnpj in rows:
        companies[document, name] |= {cnpj} - {None}
    by_document = defaultdict(list)
    for document, name in companies:
        by_document[document].append(name)
    found = set()
    for document, names in by_document.items():
        groups = []
        for name in names:
            a = fold(name)
            near = [
                g for g in groups
                if any(a and (a == (b := fold(x)) or min(len(a), len(b)) >= 6 and edits(a, b) <= 2) for x in g)
            ]
            groups = [g for g in groups if g not in near] + [[name, *(x for g in near for x in g)]]
        for g in groups:
            n = len(set().union(*(companies[document, x] for x in g)))
            found |= {(document, name, min(g), len(g), n) for name in g}
    return found


# Made-up names: accents, case, typos in every part, chains of typos, and names that fold to nothing.
NAMES = """JOSÉ DA SILVA|Jose da Silva|JOSE D SILVA|JOSE DA SYLVAA|JO SE DA SILV|OSE DA SILVA|XJOSE DA SILVAX|JOSE DA SOUZA
ANA|ANB|ANA.|ABCDEF|ABCXYF|ABCXYZ|ABCDE|ÀBCDÉF|!!!|???|МАРИЯ|ḰELVINK|KELVINK|BCDEFG|ZZABCDEF|ZZZABCDEF""".replace("\n", "|").split("|")


def test_spellings_match_a_comparison_of_all_pairs(spark):
    rows = [("***000001**" + " " * (i % 2), n, i % 5 or None) for i, n in enumerate(NAMES)]
    rows += [("***000002**", n, 7) for n in NAMES[::2]] + rows[:4]
    odd = [("***999999**x", "ANA", 1, 2), ("***000001**", None, 1, 2), (None, "ANA", 1, 2), ("***000001**", "ANA", 9, 3)]
    df = spark.createDataFrame([(*r, 2) for r in rows] + odd, "documento_socio string, nome_socio string, cnpj bigint, tipo_socio int")
    got = [tuple(r) for r in persons.resolve_persons(df).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected_persons({(d.rstrip(" "), n, c) for d, n, c in rows})
    assert persons.resolve_persons(df.limit(0)).count() == 0


def test_persons_of_the_odd_table(spark, odd_dir):
    partners = ctx.silver_partners_view(spark, odd_dir)
    document = F.rtrim("documento_socio")
    rows = partners.where("tipo_socio = 2 AND nome_socio IS NOT NULL").where(document.rlike(r"^\*{3}[0-9]{6}\*{2}$"))
    rows = {tuple(r) for r in rows.select(document, "nome_socio", "cnpj").collect()}
    assert {tuple(r) for r in persons.resolve_persons(partners).collect()} == expected_persons(rows)
