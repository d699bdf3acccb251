"""Jobs that read their inputs, compose operators and write or return the result.

A function that takes ``(spark, data_dir)`` runs on a Parquet snapshot of the raw tables. Any tables it writes go to
the given warehouse or, by default, a new one in the session's scratch storage. The ``.sql`` files next to
the jobs are independent implementations of the same results; see ``crosscheck``.
"""
