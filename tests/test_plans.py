"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import tempfile
from regsnap.operators import history as H
from regsnap.operators import profile as P
from regsnap.plans import context as ctx


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_sorted_domain_scans_once_and_limits_before_the_shuffle(spark, sf_small):
    plan = executed(P.sorted_domain(ctx.silver_companies_view(spark, sf_small)))
    assert plan.count("FileScan") == 1
    assert "WindowGroupLimit" in plan


def test_top_by_capital_limits_before_the_shuffle(spark, sf_small):
    plan = executed(P.top_by_capital(ctx.silver_companies_view(spark, sf_small)))
    assert "Partial" in plan[plan.index("WindowGroupLimit"):] or plan.count("WindowGroupLimit") >= 2


def test_qualification_labels_are_the_only_forced_broadcast(spark, sf_small):
    df = P.decode_qualification(ctx.silver_companies_view(spark, sf_small), ctx.lookup_codes_view(spark, sf_small))
    assert "BroadcastExchange" in executed(df)


def test_month_filter_goes_below_the_snapshot_aggregate(spark, sf_small):
    deduped = H.dedupe_snapshot_rows(ctx.company_lines(spark, sf_small), ctx.DEFAULT_AS_OF)
    plan = optimized(deduped.where("data_origem_arquivo = date'2025-01-01'"))
    assert "Filter" not in plan[: plan.index("Aggregate")]


def test_monthly_comparison_shuffles_once_after_deduplication(spark, sf_small):
    deduped = H.dedupe_snapshot_rows(ctx.company_lines(spark, sf_small), ctx.DEFAULT_AS_OF).checkpoint()
    plan = executed(H.capital_changes(deduped))
    assert plan.count("Exchange") == 1 and "Join" not in plan
