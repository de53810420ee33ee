"""Restartable streaming jobs. Each processes all available files, then returns its output table."""
