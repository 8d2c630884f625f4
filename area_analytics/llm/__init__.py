"""Preparing text corpora and embeddings for training language models.

Each module holds one job as functions of DataFrames: searches over embeddings, token
files, sequence packing, byte-level tokenization, language identification, scans for
secrets and licenses, toxicity scores and near-duplicate groups. ``queries`` applies them
to the tables of a folder.
"""
