"""Bronze maintenance and point-in-time queries."""
