"""Operators that prepare a text corpus for language-model training.

Each module holds one operator as functions over DataFrames, followed by a job that
reads the tables of a data folder, applies the operator and returns one row per
document, page or piece. Nothing else in the package imports this subpackage.
"""
