"""Song catalog cleaning, export diffs, and artist and album reports."""
