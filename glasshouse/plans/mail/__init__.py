"""Registry changes received by email: the GLN feed and mutation files."""
