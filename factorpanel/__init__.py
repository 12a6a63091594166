"""factorpanel: equity prices and company statements turned into model-ready datasets on Spark.

The library is a set of plain functions over Spark DataFrames:

* ``factorpanel.sources``   - declared schemas, readers and writers (Parquet and CSV).
* ``factorpanel.functions`` - factor expressions (``Column`` builders) over a (ticker, date) panel.
* ``factorpanel.operators`` - DataFrame-to-DataFrame steps: current bars, joins, scaling, splits.
* ``factorpanel.plans``     - end-to-end jobs that read a folder of tables and return or write results.
* ``factorpanel.streaming`` - Structured Streaming jobs that keep derived tables current.

Everything is expressed with built-in Spark SQL operators so Catalyst can prune, push down and
plan the work; no job collects data to the driver.
"""

__version__ = "0.1.0"
