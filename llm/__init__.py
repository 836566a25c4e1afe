"""Operators that turn raw text, pages and vectors into training data.

Each module holds one operator for DataFrames of any size and, at its end, a
job of (spark, data_dir) that applies it to the tables of a folder.
"""
