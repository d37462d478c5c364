"""Hours, days and printed times are UTC, whatever the session's time zone."""

from __future__ import annotations

import pytest
from support import data_root, normalise, spark_rows

from fleetlens.plans import catalog_jobs


@pytest.mark.parametrize("name", [
    "session_export", "wait_event_summary", "fleet_top_statements",
    "cache_hit_trend", "history_ingest", "dump_parse_failures",
    "unpack_activity_dumps"])
def test_same_rows_in_another_time_zone(spark, name):
    found = []
    try:
        for zone in ("UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found.append(normalise(spark_rows(catalog_jobs()[name](spark, f"{data_root()}/sf0.001"))[1]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] and found[0] == found[1]
