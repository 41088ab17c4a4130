"""Predefined reports and jobs over a dataset directory, each a function of `(spark, data_dir)`.

Jobs that write tables use a scratch warehouse and return the results read back from it.

Most functions have a matching `..._SQL` constant with the equivalent DuckDB query, written against
views named after the dataset's tables. The library never runs these queries. They serve as an
executable specification: the tests compare each function's output with its reference query.
"""
