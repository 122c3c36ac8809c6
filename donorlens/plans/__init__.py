"""All analyses and jobs, exposed as functions of ``(spark, data_dir)`` using the default report settings.

Each plan reads its tables from ``data_dir`` and returns a DataFrame. Plans that write output use a new
scratch directory; ``jobs`` and ``streaming`` accept persistent directories. The ``*_SQL`` constant next to a plan
is an independent reference implementation in DuckDB SQL, and the tests compare the two results.
"""
