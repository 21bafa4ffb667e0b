"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to a folder of Parquet tables.  Nothing outside this
subpackage imports it.
"""
