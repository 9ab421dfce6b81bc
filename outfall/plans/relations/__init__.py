"""Account relationships beyond a single shared address."""
