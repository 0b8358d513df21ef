"""File discovery and parsing for shared drives."""
