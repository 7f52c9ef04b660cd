"""Named jobs over the delivered tables.

Every job is a function `(spark, data_dir) -> DataFrame` that reads the tables
it needs from `data_dir` and returns its result lazily. Where a job's result
can be stated in SQL, the module holds that statement as a constant named
`<JOB>_SQL`, written for DuckDB over views named after the tables; the tests
compare the job with it.
"""
