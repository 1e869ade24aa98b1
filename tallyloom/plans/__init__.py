"""Data models and the jobs that publish them, organized by domain.

In each domain, ``queries`` contains entry points that take ``(spark, source_dir)``, and
``duckdb_sql`` contains the equivalent reference SQL that the tests compare against.
"""
