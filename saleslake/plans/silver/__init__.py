"""Building and repairing Silver."""
