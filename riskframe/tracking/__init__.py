"""Experiment tracking: the run log, hyperparameter search trials and the model registry."""
