"""Data warehouse jobs for a customer service desk, built on the rest of the library.

There are two kinds of function. A *load* takes a ``Warehouse`` and its parameters and writes to
the warehouse tables; ``jobs`` registers the loads under their scheduler names. A *trial* or
*report* takes a session and a directory with one ``<table>.parquet`` per table, and returns a
DataFrame. Trials run the loads in a new database, never in that directory, and return their output.

Each module has a companion ``_sql`` module that defines the expected results of its trials and
reports in DuckDB SQL, independently of the Spark code. The tests compare the two.
"""
