"""Structured Streaming jobs with checkpointed state and idempotent per-batch output."""
