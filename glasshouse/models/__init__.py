"""Machine learning jobs. Models are fitted with aggregations and stored as regular tables."""
