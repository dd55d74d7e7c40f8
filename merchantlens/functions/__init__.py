"""Column expressions shared by the jobs: ids, months, text parsing, bins, statistics."""
