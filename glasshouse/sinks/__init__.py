"""Sinks for publishing results as tables, delimited text and JSON documents."""
