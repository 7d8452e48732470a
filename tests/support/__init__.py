"""Test helpers: synthetic tables, result comparisons and row-by-row reference implementations of the jobs."""
