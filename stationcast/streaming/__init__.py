"""Structured Streaming versions of the cleaning and scoring jobs.

Every sink is idempotent per micro-batch: a batch writes into folders named
by its batch id with overwrite, so a batch replayed after a failure
replaces its own output instead of repeating it, and the query's
checkpoint records which batches are committed.
"""
