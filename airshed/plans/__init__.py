"""Predefined jobs over a directory of telemetry tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write tables also take a ``store`` directory. Rerunning a job with the same store resumes or refreshes
its tables. Without a store, the job uses a new scratch directory that lasts for the lifetime of the application.
"""
