"""Readers and writers for tables and fitted artifacts."""
