"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (DataFrames in,
DataFrames out) and, at its end, the job that applies it to the tables of a
folder. Nothing else in jewelcase imports this subpackage.
"""
