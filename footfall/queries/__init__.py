"""Predefined queries over a folder of flat tables, each a function of ``(spark, data_dir)``.

Queries that publish write to a temporary warehouse and return the stored data. Companion
``*_sql`` modules provide the equivalent DuckDB SQL, which the tests use as a reference.
"""
