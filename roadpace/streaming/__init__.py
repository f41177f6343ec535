"""Structured Streaming jobs that keep result tables up to date as rows arrive.

Devices send out-of-order and duplicate events and have clock skew, and one late passage can change rows that were
already written. A watermark would drop such passages or delay every result for days, so the jobs keep their state
in day-partitioned tables instead. Each micro-batch selects the stored rows adjacent to its own before any shuffle,
recomputes them with the batch query code, and writes only the rows that changed. Every step is idempotent, so
neither a replay after a restart nor the micro-batch boundaries affect the result.
"""
