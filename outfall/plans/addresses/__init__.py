"""Address cleaning, matching and clustering. Address spelling determines which accounts are linked."""
