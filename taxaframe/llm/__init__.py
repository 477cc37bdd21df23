"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to whole
tables of a folder.
"""
