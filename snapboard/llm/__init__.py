"""Operators that prepare text for training language models.

Each module holds one operator that takes DataFrames and returns one;
``queries`` applies them to the stored tables.
"""
