"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over DataFrames of documents, pages or embeddings; `jobs` applies
them to a folder of tables.
"""
