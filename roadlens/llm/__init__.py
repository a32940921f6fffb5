"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a DataFrame and one job that applies it to a table
of a folder. Nothing else in the library depends on this package.
"""
