"""Ready-made reports and job runs, each a function of a session and a folder of Parquet tables.

They fix the parameters of the operators and jobs for reporting at mid-year 2026. Those that write
do so to a new store in the shared folder, and the input folder is never changed. The ``sql`` folder
states the same results in plain SQL.
"""
