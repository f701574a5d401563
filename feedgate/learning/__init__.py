"""Jobs that learn models and rules from historical data."""
