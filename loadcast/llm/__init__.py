"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface.  The operators never
read by path: they take and return DataFrames, and keep intermediate tables
only in the shared folder the session names.  :mod:`loadcast.llm.jobs` applies
them to the stored tables.
"""
