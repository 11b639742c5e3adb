"""Operators that prepare text corpora for training language models.

Each module holds one operator. It takes and returns DataFrames, names its
columns as arguments or in its docstring, and says there what nulls, empty
texts, ties and repeated rows give. ``jobs`` applies the operators to a folder
of corpus tables.
"""
