"""Named queries. Each runs a job or a report over a directory of exported tables.

A query takes a Spark session and the directory, and returns a DataFrame. Any files it writes go to
a new work directory under ``spark.checkpoint.dir``. If the result can be expressed in SQL, a
matching ``NAME_SQL`` constant holds the DuckDB reference query that the tests compare against.
"""
