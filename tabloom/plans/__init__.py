"""Jobs: each binds operators to a named input table under a root folder.

Every job is a function ``(spark, root) -> DataFrame`` that reads whole
tables from ``root`` and returns a lazily planned result.
"""
