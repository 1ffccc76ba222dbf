"""Approximate statistics within their stated error, and graph jobs on the real tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from regsnap.operators import history as H
from regsnap.operators import ownership as O
from regsnap.operators import profile as P
from regsnap.plans import context as ctx
from regsnap.plans import report_jobs
from tests.test_ownership import components, top_owners


def test_capital_quantiles_within_rank_bound(spark, sf_medium):
    deduped = H.dedupe_snapshot_rows(ctx.company_lines(spark, sf_medium), ctx.DEFAULT_AS_OF)
    month = deduped.where(F.col("data_origem_arquivo") == F.lit("2025-01-01").cast("date"))
    got = {r.cod_porte: r for r in P.capital_quantiles(month).collect()}
    values = {}
    for r in month.where("capital_social IS NOT NULL AND cod_porte IS NOT NULL").select("cod_porte", "capital_social").collect():
        values.setdefault(r.cod_porte, []).append(r.capital_social)
    assert set(got) == set(values)
    for size, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[size].n == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = getattr(got[size], col)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approx_distinct_within_five_percent(spark, sf_medium):
    partners = ctx.silver_partners_view(spark, sf_medium)
    got = {r.data_origem_arquivo: r for r in P.approx_distinct_partners(partners).collect()}
    exact = (
        partners.where("data_origem_arquivo IS NOT NULL")
        .groupBy("data_origem_arquivo")
        .agg(
            F.count_distinct(F.when(F.col("nome_socio").isNotNull(), F.struct("documento_socio", "nome_socio"))).alias("p"),
            F.count_distinct("cnpj").alias("c"),
            F.count(F.lit(1)).alias("n"),
        )
        .collect()
    )
    for r in exact:
        g = got[r.data_origem_arquivo]
        assert abs(g.partners - r.p) <= 0.05 * r.p
        assert abs(g.companies - r.c) <= 0.05 * r.c
        assert g.rows == r.n


def test_graph_jobs_on_real_edges(spark, sf_medium):
    partners = ctx.silver_partners_view(spark, sf_medium)
    edges = [(r.owned, r.owner) for r in O.ownership_edges(partners, "2025-01-01").collect()]
    assert edges
    groups = {r.cnpj: (r.group_id, r.group_size) for r in report_jobs.corporate_groups(spark, sf_medium).collect()}
    assert groups == components(edges)
    owners = {(r.cnpj, r.ultimate_owner): r.depth for r in report_jobs.ultimate_owners(spark, sf_medium).collect()}
    assert owners == top_owners(edges)


def test_shifted_columns_come_from_a_trailing_backslash(spark, sf_medium):
    from regsnap.operators import audits as A

    lines = ctx.company_lines(spark, sf_medium)
    shifted = A.shifted_columns(lines).collect()
    assert shifted
    for r in shifted:
        assert '\\";' in r.line
        assert r.read_qualificao_responsavel is not None
    merged = {(r.source_file, r.line_no) for r in A.merged_field_lines(lines).where("reason = 'backslash_before_quote'").collect()}
    assert {(r.source_file, r.line_no) for r in shifted} <= merged
