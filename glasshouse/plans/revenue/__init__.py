"""Revenue and prices of subscription contracts."""
