"""Data sources and sinks: databases, the Bronze layer, the target system and their logs."""
