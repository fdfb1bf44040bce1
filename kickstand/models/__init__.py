"""Models trained on ride data.

Models are trained on counts aggregated by combination of coarse features rather than on individual
rides, so the rides are scanned only once or twice regardless of the number of training iterations.
Each module ends with named queries that take `(spark, data_dir)`.
"""
