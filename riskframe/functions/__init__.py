"""Row-level column expressions and helpers for adding them to a DataFrame."""
