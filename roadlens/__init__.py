"""roadlens: trip, road-network and driver-fatigue analytics on Spark DataFrames.

Layers:
  sources    reading input tables, dense trip ids, writing and reconciling outputs
  functions  column expressions (time of day, rounding, WKB geometry, JSON lists, tags)
  operators  DataFrame -> DataFrame building blocks (trips, marts, sessions, fatigue,
             spatial joins, road network, area members, model advice)
  plans      whole jobs over a folder of input tables: each takes (spark, base_dir)
  streaming  Structured Streaming forms of the ingest and the kept-current marts
"""

__version__ = "0.2.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the few Arrow batch functions by value, so executors need no install of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
