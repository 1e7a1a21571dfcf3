"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own interface; ``queries`` applies
them to the stored tables. Nothing else in the library imports this package.
"""
