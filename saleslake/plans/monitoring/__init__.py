"""Data quality and timeliness."""
