"""Preparing training text at scale: deduplication, scans, scoring, tokens and packing.

Each module holds one operator over DataFrames of documents; ``queries`` applies them to
the tables of a data folder.
"""
