"""Batch jobs that read and modify stored tables. Each is safe to retry after a failure."""
