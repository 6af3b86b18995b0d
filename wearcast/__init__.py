"""wearcast: failure-risk scoring of machine sensor readings on Spark.

The library turns a feed of per-machine sensor readings into a feature table
(gap fills, calendar fields, rolling statistics and lags per machine), splits it
by time, trains a class-balanced random forest with MLlib, evaluates it, and
scores new readings or JSON scoring requests in batches or as a stream.

Every step is a DataFrame transformation; per-machine series work is split into
bounded chunks so that a machine carrying a large share of all rows never ends
up in a single task.
"""

from wearcast.spec import FeatureSpec

__all__ = ["FeatureSpec"]
