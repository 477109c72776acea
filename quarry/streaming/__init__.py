"""Structured Streaming jobs: checkpointed queries whose micro-batch writes are idempotent by batch id."""
