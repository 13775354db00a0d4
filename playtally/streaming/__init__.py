"""Structured Streaming jobs that accept arbitrarily late plays and resume from checkpoints."""
