"""Operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames; ``jobs`` runs
them over the tables of a data folder.  Functions that run inside tasks are
imported by the executors, so the package must be on their Python path.
"""
