"""Data quality reports for incoming feeds."""
