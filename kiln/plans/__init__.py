"""End-to-end jobs over the raw logs."""
