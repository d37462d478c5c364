"""fleetlens: DataFrame analytics for database-fleet telemetry.

Session, lock and statement snapshots, cluster-manager probes, block-device
counters and monitoring history go in as Spark DataFrames; reports, dashboard
panels, derived series and alert problems come out.  Every operator is a plain
DataFrame transformation planned by Catalyst, and the stateful ones also run as
Structured Streaming jobs.
"""

__version__ = "0.1.0"
