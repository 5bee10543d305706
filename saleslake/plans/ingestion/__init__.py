"""Queries that publish sales to the topic and ingest them into Bronze."""
