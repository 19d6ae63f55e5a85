"""Preparation of text corpora for training language models.

Each module holds one operator: a function from DataFrame to DataFrame with
its own parameters.  ``tables`` applies the operators to a folder of stored
tables.  Nothing outside this package imports it.
"""
