"""Ownership graph jobs against brute-force graph walks on small made-up graphs."""

from __future__ import annotations

import datetime as dt
from collections import deque

from regsnap.operators import ownership as O

# Made-up (owned, owner) edges: a chain, a cycle, a self edge, a diamond and a lone pair.
EDGES = [
    (1, 2), (2, 3), (3, 4),
    (10, 11), (11, 12), (12, 10), (12, 13),
    (20, 20),
    (30, 31), (30, 32), (31, 33), (32, 33),
    (40, 41),
    (50, 51), (51, 50),
]


def components(edges):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    seen, out = set(), {}
    for start in sorted(adj):
        if start in seen:
            continue
        group, queue = [], deque([start])
        seen.add(start)
        while queue:
            n = queue.popleft()
            group.append(n)
            for m in adj[n]:
                if m not in seen:
                    seen.add(m)
                    queue.append(m)
        for n in group:
            out[n] = (min(group), len(group))
    return out


def top_owners(edges):
    up = {}
    for a, b in edges:
        if a != b:
            up.setdefault(a, set()).add(b)
    out = {}
    for start in up:
        depth = {start: 0}
        queue = deque([start])
        while queue:
            n = queue.popleft()
            for m in up.get(n, ()):
                if m not in depth:
                    depth[m] = depth[n] + 1
                    queue.append(m)
        for node, d in depth.items():
            if node != start and node not in up:
                out[(start, node)] = d
    return out


def edges_df(spark):
    return spark.createDataFrame(EDGES, "owned bigint, owner bigint")


def test_connected_groups_match_brute_force(spark):
    got = {r.cnpj: (r.group_id, r.group_size) for r in O.connected_groups(edges_df(spark)).collect()}
    assert got == components(EDGES)


def test_ultimate_owners_match_brute_force(spark):
    got = {(r.cnpj, r.ultimate_owner): r.depth for r in O.ultimate_owners(edges_df(spark)).collect()}
    expected = top_owners(EDGES)
    assert got == expected
    assert got[(1, 4)] == 3 and got[(30, 33)] == 2 and (50, 51) not in got


def test_edges_from_partner_rows(spark):
    jan = dt.date(2025, 1, 1)
    rows = [
        (jan, 5, 1, "00000007000199"),
        (jan, 6, 1, "***123456**"),
        (jan, 8, 2, "00000009000199"),
        (jan, None, 1, "00000010000199"),
        (dt.date(2024, 12, 1), 11, 1, "00000012000199"),
        (jan, 13, 1, "0000001400019"),
    ]
    partners = spark.createDataFrame(rows, "data_origem_arquivo date, cnpj bigint, tipo_socio int, documento_socio string")
    assert [tuple(r) for r in O.ownership_edges(partners, "2025-01-01").collect()] == [(5, 7)]


def test_long_chain_and_wide_holding(spark):
    # Made-up graph: a 25-company chain ending in a cycle, and one holding owning 200 companies.
    chain = [(i, i + 1) for i in range(1000, 1024)] + [(1024, 1020)]
    holding = [(2000 + i, 1999) for i in range(200)]
    edges = chain + holding
    df = spark.createDataFrame(edges, "owned bigint, owner bigint")
    got_groups = {r.cnpj: (r.group_id, r.group_size) for r in O.connected_groups(df).collect()}
    assert got_groups == components(edges)
    got_owners = {(r.cnpj, r.ultimate_owner): r.depth for r in O.ultimate_owners(df).collect()}
    assert got_owners == top_owners(edges)
    assert all(owner == 1999 for _, owner in got_owners)


def test_long_chain_with_falling_keys_takes_few_steps(spark, monkeypatch):
    from regsnap.operators import graphs

    steps = []
    real = graphs._fingerprint
    monkeypatch.setattr(graphs, "_fingerprint", lambda edges: steps.append(1) or real(edges))
    n = 800
    edges = spark.createDataFrame([(n - i, n - i - 1) for i in range(n - 1)], "owned bigint, owner bigint")
    rows = O.connected_groups(edges).collect()
    assert len(rows) == n and {(r.group_id, r.group_size) for r in rows} == {(1, n)}
    assert len(steps) <= 14


def test_foreign_chains_match_brute_force(spark):
    foreign = [4, 13, 2, 51, 60]
    got = {r.cnpj: (r.depth, r.foreign_company) for r in O.foreign_chains(
        edges_df(spark), spark.createDataFrame([(c,) for c in [*foreign, 4, None]], "cnpj bigint")
    ).collect()}
    owned = {}
    for a, b in EDGES:
        owned.setdefault(b, set()).add(a)
    ways = {}
    for top in foreign:
        depth, queue = {top: 0}, deque([top])
        while queue:
            n = queue.popleft()
            for m in owned.get(n, ()):
                if m not in depth:
                    depth[m] = depth[n] + 1
                    queue.append(m)
        for node, d in depth.items():
            ways.setdefault(node, []).append((d, top))
    assert got == {node: min(found) for node, found in ways.items()}
    assert got[1] == (1, 2) and got[10] == (3, 13) and got[60] == (0, 60)


def test_owners_are_linked_by_document_then_name(spark):
    companies = spark.createDataFrame(
        [(7, "Açaí Ltda"), (7, "Acai Norte"), (8, "DUAS SA"), (9, "duas s.a."), (10, None)], "cnpj bigint, razao_social string"
    )
    # Made-up partner rows: company, type, document, name.
    rows = [
        (1, 1, "00000007000199  ", "ACAI LTDA"),
        (2, 1, "00000007000199", "Outra"),
        (1, 1, "00000010000100", None),
        (1, 1, "99999999000199", "acai norte"),
        (3, 1, "99999999000199", "acai norte"),
        (1, 1, None, "Duas S/A"),
        (1, 1, None, "..."),
        (1, 2, None, "Ana"),
    ]
    partners = spark.createDataFrame(rows, "cnpj bigint, tipo_socio int, documento_socio string, nome_socio string")
    got = {r[:2]: r[2:] for r in map(tuple, O.link_owners(companies, partners).collect())}
    assert got == {
        ("00000007000199  ", "ACAI LTDA"): (7, "document", True, 1),
        ("00000007000199", "Outra"): (7, "document", False, 1),
        ("00000010000100", None): (10, "document", False, 1),
        ("99999999000199", "acai norte"): (7, "name", None, 2),
        (None, "Duas S/A"): (None, "ambiguous", None, 1),
        (None, "..."): (None, "none", None, 1),
    }
