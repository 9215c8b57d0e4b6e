"""Named queries: functions that take ``(spark, data_dir)`` and read the tables in that directory.

Queries expressible in SQL have a DuckDB reference implementation in the matching ``_sql``
module. The tests compare the two results.
"""
