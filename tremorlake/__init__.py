"""tremorlake: a Spark-native lake for daily seismic event feeds.

The package lands CSV answers of an earthquake event feed as a raw Parquet
layer, normalizes them into a typed fact table, maintains two keyed daily
marts (event counts and mean depth) and offers a set of catalogue analytics
over the facts. Everything is expressed with DataFrames and Spark SQL; the
few pieces of per-row Python (CSV tokenizing, Unicode normalization) run as
Arrow-batched helpers inside Spark tasks.
"""

__version__ = "0.1.0"
