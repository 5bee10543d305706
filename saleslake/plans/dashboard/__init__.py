"""Queries for the five dashboard reports, individually and combined."""
