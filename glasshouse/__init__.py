"""Spark jobs for horticultural master data: catalogs, registries, email feeds and reports."""

__version__ = "0.1.0"
