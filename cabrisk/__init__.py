"""Trip-risk analytics on Spark.

Cleans raw taxi trip records while accounting for every removed row, builds
zone, location and driver tables, computes a zone-by-hour-of-day risk grid
(exposure, congestion, fare volatility, risk) and scores drivers from the
zones and hours they work.  Every operator is a lazy ``DataFrame -> DataFrame``
function built from Spark's own expressions.
"""

__version__ = "0.1.0"
