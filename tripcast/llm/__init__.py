"""Operators that prepare text, page and vector tables for training language models.

Every operator is a function of DataFrames. Nothing else in the library imports
this subpackage.
"""
