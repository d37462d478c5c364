"""Every job that has independent SQL must return exactly what the SQL returns,
at two scales."""

from __future__ import annotations

import pytest
from support import assert_same

from fleetlens.plans import catalog_jobs
from fleetlens.plans.sql import available, load

JOBS = catalog_jobs()


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_sql(spark, name, scale):
    from support import data_root
    root = f"{data_root()}/{scale}"
    assert name in JOBS, f"no job registered for {name}.sql"
    assert_same(JOBS[name](spark, root), root, load(name), expect_rows=False)
