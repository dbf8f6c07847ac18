"""Built-in queries over a directory of input tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write data use a new scratch directory and read their result back from it. To retain the output, call the
jobs in `airmart.plans` and `airmart.streaming` with your own paths.
"""
