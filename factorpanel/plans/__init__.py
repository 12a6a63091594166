"""End-to-end jobs.

Every job takes a ``SparkSession`` and the folder that holds the input tables (one
``<name>.parquet`` per table), plus optional parameters, and returns a DataFrame. Jobs that
persist results write below the session's work folder (``factorpanel.session.work_dir``) and
return the written table read back.
"""
