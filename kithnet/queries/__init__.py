"""Every job and analysis as a function of a session and a folder of Parquet tables.

A job that publishes files or changes the serving store does so in a trial workspace in scratch space, so the
folder is only ever read. Where plain SQL can state a result, that SQL stands beside the function, in DuckDB's
dialect, as its specification.
"""
