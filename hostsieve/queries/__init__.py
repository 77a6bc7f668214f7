"""Predefined queries over a folder of the service's tables.

Each query is a function of `(spark, data_dir)` that returns a DataFrame. Where the result can be
expressed in SQL, an accompanying `NAME_SQL` constant holds the DuckDB equivalent, and the tests
compare the two. Any data that a query writes goes to a new scratch folder, or to a new folder
under `spark.hostsieve.outputDir` if that is set.
"""
