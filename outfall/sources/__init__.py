"""Readers for the billing tables and writers for job results."""
