"""Operators that turn raw pages, documents and dialogues into training data for language models.

Nothing else in the library depends on this package. `queries` applies each operator to a folder
of tables, and README.md in this folder describes them.
"""
