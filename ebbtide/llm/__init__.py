"""Operators that turn a raw text corpus into training data for language models.

Each operator takes and returns DataFrames; ``queries`` applies them to the tables in a directory. Documents
have ``doc_id`` and ``text`` columns. The rest of the library does not depend on this subpackage.
"""
