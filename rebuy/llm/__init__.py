"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator that takes DataFrames and keeps its own
parameters, and one job ``(spark, corpus_dir) -> DataFrame`` that applies it
to a whole table.  Nothing else in the library imports this package.
"""
