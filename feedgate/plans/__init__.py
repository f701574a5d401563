"""Load configuration, validation, execution and auditing."""
