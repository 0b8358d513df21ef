"""Code list ingestion from paginated API responses and dated snapshot files."""
