"""Prepare text corpora for language model training.

The operators take and return DataFrames. A documents table has an integer `doc_id` column and a `text` column.
Each operator selects the columns it needs before adding any, so extra input columns cannot cause name collisions.
"""
