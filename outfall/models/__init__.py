"""Models that estimate values missing or uncertain in the billing data."""
