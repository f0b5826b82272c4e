"""quarry: distributed text statistics, survey recoding, data profiling, gap filling,
hypothesis tests, outlier detection and collaborative-filtering recommenders on Spark.

Every operator takes and returns lazy DataFrames; the work runs as Spark joins,
aggregations, windows and streaming state. Job-level entry points live in
``quarry.plans``; streaming jobs in ``quarry.streaming``.
"""

__version__ = "0.1.0"
