"""Structured Streaming versions of the migration stages, for extracts that continue to arrive during cutover."""
