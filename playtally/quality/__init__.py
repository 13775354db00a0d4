"""Data profiling and quality checks to run on inputs before relying on their metrics."""
