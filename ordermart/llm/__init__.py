"""Preparing text corpora for training language models.

Each module holds one operator with a general interface: it takes DataFrames
and column names and returns DataFrames. ``jobs`` applies the operators to the
corpus tables of a folder.
"""
