"""Predefined queries over a directory of register tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output also take
an ``out_dir``; by default they write to scratch, which is deleted when the application ends.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the query gives a reference
implementation in DuckDB's dialect, written for clarity, not scale. The tests compare the two.
"""
