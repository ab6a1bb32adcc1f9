"""Operators that prepare a text corpus for language-model training.

Each module holds one operator as a function of DataFrames; ``queries`` applies
them to a folder of tables.  Nothing else in the library imports this package.
"""
