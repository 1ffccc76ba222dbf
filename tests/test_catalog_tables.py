"""Catalog tables: namespaces, month replacement on rerun, bucketed co-location."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from regsnap import layouts as L
from regsnap.plans import context as ctx
from regsnap.sources import tables as io


def test_save_table_replaces_months_and_buckets_by_key(spark, sf_small):
    db = "t_" + uuid.uuid4().hex[:8]
    partners = ctx.silver_partners_view(spark, sf_small).select(*L.SILVER_PARTNERS_SCHEMA.fieldNames())
    columns = [c for c in partners.columns if c != "data_origem_arquivo"] + ["data_origem_arquivo"]
    io.save_table(partners.select(*columns), "tbl_slv_socios", db, ["data_origem_arquivo"], ["cnpj"], 8)
    before = io.scan_table(spark, "tbl_slv_socios", db).count()
    assert before == partners.count()
    # Rerun for one month: that month is replaced, the others stay.
    jan = partners.select(*columns).where(F.col("data_origem_arquivo") == F.lit("2025-01-01").cast("date"))
    io.save_table(jan, "tbl_slv_socios", db, ["data_origem_arquivo"], ["cnpj"], 8)
    assert io.scan_table(spark, "tbl_slv_socios", db).count() == before
    # A per-company aggregate over the bucketed table needs no shuffle.
    agg = io.scan_table(spark, "tbl_slv_socios", db).groupBy("cnpj").agg(F.count(F.lit(1)).alias("n"))
    plan = agg._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    spark.sql(f"DROP DATABASE {db} CASCADE")
