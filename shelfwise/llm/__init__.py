"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames and the job of (spark, tables folder)
that applies it to a whole table.
"""
