"""Batch jobs.

Each module provides reusable functions on DataFrames and folders, plus one `(spark, data_dir)`
entry point per job that runs it on the input tables in that folder. A job also takes `settings` if
it is configurable, and an output folder `out` if it publishes tables. Jobs can share an output
folder, and rerunning a job overwrites its tables.
"""
