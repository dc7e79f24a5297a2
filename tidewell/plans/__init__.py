"""Ready-made jobs over a folder of Parquet tables.

Each job is a function ``(spark, base)`` where ``base`` is the folder holding the
tables; it reads what it needs with declared schemas, runs the operators and
returns the result DataFrame. Where a result can be stated in SQL, the module
holds that statement beside the job as a constant named for what it computes,
written for DuckDB over the same tables registered as views.
"""
