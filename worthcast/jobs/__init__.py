"""Batch jobs that write their results to storage. Each takes a session and a workspace and returns its main table."""
