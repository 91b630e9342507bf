"""Preparing text corpora for language-model training, as Spark jobs.

Every module holds one operator.  Operators take DataFrames and return
DataFrames; rows are spread and shuffled by Spark, and Python inside a task
works on Arrow batches with numpy.  ``jobs`` applies the operators to the
tables of a corpus folder.
"""
