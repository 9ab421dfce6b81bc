"""The sewer-only report, its stages and its corrected variants."""
