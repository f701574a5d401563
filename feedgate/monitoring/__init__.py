"""Jobs that analyze the audit log of previous runs."""
