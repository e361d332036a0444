"""Data quality checks on the deliveries, records and lookups that feed the published metrics."""
