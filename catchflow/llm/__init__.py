"""Preparation of text corpora for training language models, as Spark jobs.

Every module holds one operator that takes and returns DataFrames; ``jobs``
applies them to the tables of a corpus folder.
"""
