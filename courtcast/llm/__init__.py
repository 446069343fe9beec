"""Operators that prepare text and vectors for training language models.

Each module holds one operator with a general interface (any DataFrame, column
names as arguments).  ``jobs`` applies them to whole tables of a folder.
Nothing outside this subpackage imports it.
"""
