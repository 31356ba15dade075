"""Preparation of training text for language models.

Each module holds one operator over DataFrames; ``jobs`` binds the operators
to a folder of tables.  Nothing else in the library imports this package.
"""
