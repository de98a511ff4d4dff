"""Preparing text corpora for language-model training: filtering, deduplication, mixing, packing.

Every operator takes DataFrames and returns a DataFrame; the ``*_job`` functions take a session and
a folder that holds the tables as ``<table>.parquet``.
"""
