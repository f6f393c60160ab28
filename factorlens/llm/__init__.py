"""Preparation of text corpora for training language models, on Spark.

Each module holds one operation on a table of documents (or messages); ``jobs`` applies
them to a folder of landed tables.
"""
