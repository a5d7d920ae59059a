"""Operators for preparing language-model training data at scale.

Each module holds one operator over plain DataFrames; ``queries`` applies them to the document, page
and embedding tables of a folder. Nothing else in the library imports this package.
"""
