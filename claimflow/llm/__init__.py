"""Training-data operators: text filtering, deduplication, tokenization, archives and vector search.

Nothing outside this package imports it. Each module holds one operator with a general interface
(DataFrames in, DataFrames out) and one function of ``(spark, folder)`` that applies it to the tables
in a folder. Executors import the package, so it must be on their Python path.
"""
