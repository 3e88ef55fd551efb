"""Operators that turn a corpus of documents into training data.

Each module holds one operator with its own interface; ``runs`` applies them
to a folder of tables.  Nothing outside this package imports it.
"""
