"""The company and location registry: daily loads, the master table and data quality checks."""
