"""Preparation of text and vector corpora for model training.

Each module holds one operator.  An operator takes DataFrames and parameters and returns
DataFrames; the function named after the job takes ``(spark, folder)`` and applies the
operator to the folder's table with production parameters.
"""
