"""Structured Streaming jobs: continuous ingestion of landed files and a
continuously maintained staged-sales table with store-week totals.

Each job is a ``foreachBatch`` sink whose effects are idempotent per batch:
a batch processed again after a restart leaves the same final state, so
together with the query's checkpoint every input takes effect exactly once.
"""
