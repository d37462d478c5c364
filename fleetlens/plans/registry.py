"""The device registry, kept from one hourly discovery to the next, and its log of events.

A run takes the full hours after the last one that the registry has seen.  Readings are first
reduced to one row per device and hour, so the work behind them grows with devices, not lines.
An event needs no step from hour to hour: between two hours that saw a device, it is lost at the
host's next discovery and removed at the first one past its lifetime.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from fleetlens.session import job_dir
from fleetlens.sources.store import Store
from fleetlens.sources.tables import read_table

REGISTRY = "host string, device string, last_seen long, lost boolean, bucket int"
EVENTS = "host string, device string, clock long, event string, last_seen long, day date"
BUCKETS = 16


# ---------------------------------------------------------------- jobs


JOBS = []
