"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with ``doc_id`` and ``text``. Extra columns are ignored or passed through
unchanged, regardless of name, unless an operator adds a column with the same name, which replaces them.
Nothing else in the library depends on this package.
"""
