"""coinlens: Spark jobs for historical and live prices of traded coins.

The library is a set of DataFrame-to-DataFrame functions:

* ``functions``  column expressions (market cap, percentages, tick decoding)
* ``operators``  reusable relational steps (filters, joins, top-k, ranks,
  downsampling, exact quantile cuts)
* ``sources``    readers and writers (CSV, Parquet, result stores, topics,
  zip archives, market snapshots)
* ``plans``      the batch reports built from those pieces
* ``streaming``  Structured Streaming queries over the tick topic
* ``jobs``       entry points that take a session and a folder of tables
"""

__version__ = "0.1.0"
