"""Preparing text and vectors for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
stored tables of a folder.
"""
