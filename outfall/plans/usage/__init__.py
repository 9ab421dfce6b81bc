"""Water usage per account and billing month, and analyses derived from it."""
