"""Structured Streaming forms of the order-dependent jobs.

Landed telemetry arrives in arrival order, repeated and up to 30 minutes late.
Every stateful stream keeps its state per series key in Spark's state store
(``applyInPandasWithState``): rows are buffered until the event-time watermark
has passed them, then processed in clock order, so results follow clock order
rather than arrival order.  The watermark trails the largest event time by
``LATENESS_SECONDS``.

Tick rows, whose series key is NULL, carry only an event time: they advance the
watermark so that silences are noticed while a host sends nothing, and a tick
at the end of a finite replay flushes every buffered row.

Sinks write each micro-batch into its own folder named by batch id, replacing it
when a batch is replayed after a failure, so output is exactly once across
restarts; upserted tables are read back as the newest version per key.
"""
