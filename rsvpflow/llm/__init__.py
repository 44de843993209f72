"""Operators that prepare text corpora for training language models, each a Spark job of its own.

Every operator takes DataFrames and column names, reads only the columns it
is given (further columns, whatever their names, are left alone) and returns
a new DataFrame.  ``jobs.py`` applies them to the tables of a folder.
"""
