"""tidemark: volatility regimes, RSI and table upkeep for daily market data on Spark.

The library is a set of functions from DataFrames to DataFrames, grouped as

* ``functions`` - column expressions (cent rounding, literals, bar rules),
* ``sources``   - readers and writers at the edges (tables, landed CSV, export),
* ``operators`` - reusable relational building blocks (as-of and interval
  joins, run detection, Wilder smoothing, keyed merges, SCD-2 history, checks),
* ``plans``     - the named jobs that compose them over the market tables,
* ``streaming`` - Structured Streaming versions of the upkeep jobs.
"""

__version__ = "0.1.0"
