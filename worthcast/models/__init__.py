"""Regression tree ensembles: distributed training, inference and feature attribution."""
