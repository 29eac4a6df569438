"""Preparing text corpora for language-model training.

Every operator takes DataFrames and column names and returns a DataFrame. Operators read
whole texts and all rows, and intermediate results that are read more than once go to the
shared folder named by ``spark.checkpoint.dir``.
"""
