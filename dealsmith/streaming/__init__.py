"""Structured Streaming forms of the live jobs.

Every job checkpoints its progress and state, and every micro-batch is committed under its own
``batch_id`` folder: a replay after a restart rewrites the same folder, so it is harmless.  Jobs
whose results change over time (window counts, per-pair levels) write the updated rows of each
batch; readers resolve the latest batch per key.
"""
