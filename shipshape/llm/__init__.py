"""Operators that turn raw text collections into training data for language models.

Nothing else in the library imports this subpackage. Every operator takes a DataFrame and the
names of the columns it reads, ignores all other columns, and documents what it returns for
missing and empty values. ``jobs`` holds the ready-made jobs over stored tables.
"""
