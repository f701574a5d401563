"""Jobs for raw CSV and JSON files without a reliable schema."""
