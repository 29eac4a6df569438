"""Reusable table operators: DataFrame -> DataFrame functions that take column names.

They know nothing about trips beyond the names passed to them, compose with
``DataFrame.transform`` and build lazy plans only.
"""
