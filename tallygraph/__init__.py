"""Summaries, recommendations and graph analytics for rating, purchase, weather and network data on Spark.

``tallygraph.plans`` contains the end-to-end jobs, which take input paths and return results. They are built from
``sources`` (I/O), ``operators`` (DataFrame transformations), ``streaming`` and ``functions`` (column expressions).
"""

__version__ = "0.1.0"
