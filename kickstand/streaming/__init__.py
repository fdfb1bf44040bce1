"""Structured Streaming jobs over the ride feed and incoming CSV exports.

A job takes a streaming DataFrame and a target folder, where it stores its results and its
checkpoint. `start()` runs it continuously, `run()` processes the available input and returns, and
both resume from the checkpoint. Each module ends with named queries that take
`(spark, data_dir)`, and the `sql` folder has plain SQL equivalents of their final results.
"""
