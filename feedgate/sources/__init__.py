"""Data sources and sinks: files, databases, stored tables and the shared folder."""
