"""Operators for preparing language-model training data, as Spark jobs over text tables.

Each module holds one operator as functions of DataFrames, and where the operator runs on a
standard table, a query function of ``(spark, tables_dir)``.
"""
