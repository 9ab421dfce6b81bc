"""Generic DataFrame operators that are independent of billing logic and robust to key skew."""
