"""Preparing text corpora for language models: filters, deduplication, sharding, tokens and packing.

Each module holds one operator over DataFrames; ``queries`` applies them to the
tables of a folder.
"""
