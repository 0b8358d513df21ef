"""Organic-operator certificates from stored web pages."""
