"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator as a function over DataFrames with the columns
it needs named by arguments; other columns are never read by name, so a table
may carry any extra ones. ``queries`` applies the operators to the standard
tables of a data folder.
"""
