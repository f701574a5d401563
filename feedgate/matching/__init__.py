"""Jobs that find duplicate contacts."""
