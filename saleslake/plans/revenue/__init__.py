"""Revenue by dimension and over time."""
