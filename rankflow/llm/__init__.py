"""Preparation of text corpora for training language models.

One module per operation; ``queries.py`` applies each to the tables of a data
folder.  Nothing outside this package imports it.
"""
