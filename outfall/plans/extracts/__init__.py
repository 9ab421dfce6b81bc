"""Extracts of individual billing steps, for manually tracing an account or address."""
