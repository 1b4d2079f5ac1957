"""Restartable Structured Streaming jobs over the same plans as the batch jobs.

Streams read landed files (or a broker) and either use Spark's exactly-once
file sink or write inside ``foreachBatch`` with every write tagged by the
micro-batch id, so a retried or replayed batch overwrites its own output
instead of adding rows.
"""
