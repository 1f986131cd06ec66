"""candlewick: market candle analytics on Spark.

Ingests candle history (crawled API pages, landed CSV files, a live tick topic), derives
per-symbol rolling features and direction labels, trains and serves an MLlib direction
classifier, grades its live predictions, and answers the dashboard queries over the stored
predictions. Every job is a function from DataFrames (or a data folder) to a DataFrame, so the
same expressions run in batch and in Structured Streaming.
"""

__version__ = "0.1.0"
