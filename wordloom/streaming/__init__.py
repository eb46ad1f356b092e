"""Incremental versions of the jobs on Structured Streaming.

Every stream keeps its progress in a checkpoint folder, so a stopped query
restarts where it stopped. Results land in stored tables through
``foreachBatch`` upserts that set values rather than add to them, so a batch
replayed after a failure leaves the same table.
"""
