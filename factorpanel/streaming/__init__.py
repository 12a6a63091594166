"""Structured Streaming jobs that keep derived tables current as files arrive.

* ``bar_ingest``        - current-bar table from a stream of bar deliveries.
* ``backward_factors``  - backward-looking daily factors, late and restated bars included.
* ``backtest_export``   - per-date CSV export with split ratios, from bar and action streams.
* ``training_refresh``  - the training table, refreshed run by run as statements and bars arrive.
"""
