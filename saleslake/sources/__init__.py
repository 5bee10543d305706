"""Data sources and sinks: topics, tables and the input dataset."""
