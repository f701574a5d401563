"""Jobs that operate on feed configuration: specs, rule sets and dependencies."""
