"""Operators that prepare text corpora, pages and embeddings for training.

Every operator is a function from DataFrames to a DataFrame.  Spark splits
and shuffles the work; inside a task, whole Arrow batches are handled with
numpy, so a task's memory is bounded by a batch and its longest row.
"""
