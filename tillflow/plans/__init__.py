"""Named queries: each runs one job over the tables in a data folder and returns its result.

A query is a function of ``(spark, data_dir)``. Jobs that write output use a scratch folder that
lasts for the lifetime of the Spark application; to keep the output, call the job directly with your
own paths. Where a query can be expressed in plain SQL, ``NAME.sql`` next to it holds the equivalent
statement, and the tests compare the two results.
"""
