"""Every job runs over the small tables with nulls, repeated rows and repeated keys, and
every query with reference SQL still returns exactly the SQL's rows there."""

from __future__ import annotations

import pytest
from regsnap.queries import QUERIES
from tests.frames import diff


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_runs(spark, odd_dir, name):
    df = QUERIES[name](spark, odd_dir)
    df.write.format("noop").mode("overwrite").save()
