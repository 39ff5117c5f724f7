"""Preparation of language-model training data: cleaning, deduplication, tokenizing and packing.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them to the tables of a data folder.
"""
