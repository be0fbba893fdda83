"""Incremental jobs over files arriving in a folder.

Each job is a Structured Streaming aggregation with checkpointed progress.
Its sink appends every micro-batch's updated groups, with their current
values, to a folder of its own, ``batch_id=<n>``; a batch replayed after a
failure writes the same values again, so the latest value per group is
exactly what one clean run gives.  The current result is the latest value
of every group across the batches (``tidemark.streaming.batch_log``).
"""
