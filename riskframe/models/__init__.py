"""Classifier training, tuning, persistence and scoring."""
