"""Product catalog jobs: loading, classification, derived code lists and updates."""
