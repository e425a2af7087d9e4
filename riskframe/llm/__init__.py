"""Corpus preprocessing for language models: extraction, filtering, deduplication and tokenization.

Operators take a DataFrame with ``doc_id`` and ``text`` and return one result per input row,
including duplicate rows and null IDs. Null text is treated as empty. Row-level operators add their
columns, overwriting any of the same name. Operators that compare rows read only the columns they
specify. ``jobs`` applies each operator to a directory of tables.

Nothing else in the library imports this subpackage.
"""
