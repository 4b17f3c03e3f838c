"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and the table-level job that
applies it to a data folder. Nothing outside this package imports it.
"""
