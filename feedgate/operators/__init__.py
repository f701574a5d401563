"""Generic DataFrame operators with no contact- or feed-specific logic."""
