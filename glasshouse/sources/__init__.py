"""Readers for the input tables, and parsers for stored files, email and web pages."""
