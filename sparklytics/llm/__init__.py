"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface (DataFrames in and
out); ``queries`` applies them to the tables of a data folder.
"""
