"""Operators that turn raw documents, pages and embeddings into training data for language models.

Nothing else in the library imports this subpackage. Operators that add columns overwrite input columns with
the same names and preserve the rest. Operators that return a new table read only the specified columns.
"""
