"""Operators that prepare text corpora for language-model training.

Every operator is a function on DataFrames; ``queries`` applies each one to the
tables of a folder. Nothing else in the library imports this subpackage.
"""
