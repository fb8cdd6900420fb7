"""Named queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write data use a new directory under ``spark.checkpoint.dir``. Each query has a DuckDB SQL reference
implementation in the adjacent ``*_sql`` module, and the tests compare their results.
"""
