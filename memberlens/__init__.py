"""memberlens: customer segmentation and loyalty-point analytics on Apache Spark.

The package is a set of lazy functions from DataFrames to DataFrames:

* ``sources``   -- reading the stored tables, staged CSV text and uploaded ID lists
* ``functions`` -- column expressions: filter sets, text cleaning, CSV field parsing
* ``operators`` -- reusable building blocks: line de-duplication, floored running
  balances, gapless sequence numbers, exact and weighted sampling, key checks
* ``plans``     -- the analytics jobs: segments, facets, metrics, the point ledger,
  list matching, staged loads, propensity scoring
* ``streaming`` -- Structured Streaming versions of the ingest and posting jobs
* ``jobs``      -- one entry point per job, taking ``(spark, folder)``
"""

__version__ = "0.1.0"
