"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package.  Every operator takes
DataFrames and returns a DataFrame; ``queries`` applies them to the corpus
tables of a folder.
"""
