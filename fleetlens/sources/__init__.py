"""Readers for telemetry tables and writers for the stores jobs maintain."""

from fleetlens.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
