"""Named queries and jobs over a directory of input tables.

Each takes a Spark session and the input directory, and returns a DataFrame. Those that write output
also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. All
other settings are keyword arguments.

Each module has a matching ``<module>_sql.py`` with equivalent DuckDB SQL. That SQL is a simple,
unoptimised reference implementation that the tests compare against; the queries never run it.
"""
