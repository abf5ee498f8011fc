"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that write results also accept an `output` directory, which defaults to a new directory
under `spark.checkpoint.dir`. The `sql` directory has DuckDB SQL equivalents of most queries.
"""
