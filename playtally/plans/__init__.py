"""Batch jobs that read inputs, write tables and are safe to rerun after an interruption."""
