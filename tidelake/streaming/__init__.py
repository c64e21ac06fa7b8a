"""Structured Streaming variants of the daily jobs: checkpointed, restartable, idempotent."""
