"""Generic DataFrame operators for data quality, mapping, data protection, loading, reconciliation and auditing."""
