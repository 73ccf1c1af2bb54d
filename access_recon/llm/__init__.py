"""Preparation of training text: cleaning, de-duplication, mixing, sharding
and tokenised output of a document corpus.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to stored tables.
"""
