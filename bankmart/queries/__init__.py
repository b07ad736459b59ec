"""Predefined queries that run every job and analysis on a directory of exported tables.

Each query is a function ``(spark, data_dir) -> DataFrame`` that runs a job with fixed parameters for the
bank's 2018 ledger and 2023 loan book. Queries that write data use their own scratch warehouse
and never modify ``data_dir``. The ``*_sql`` modules contain reference implementations in DuckDB SQL, written
independently of the Spark plans; the tests compare the two.
"""
