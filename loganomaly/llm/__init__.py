"""Operators that prepare a text corpus for training a language model.

Each operator takes DataFrames and returns a DataFrame. ``queries`` applies
each of them, with production parameters, to the tables of one folder.
"""
