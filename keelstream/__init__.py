"""keelstream: keyed stream analytics on Spark.

Parse sensor and word feeds, then compute rolling aggregates, event-time and
processing-time windows, count windows, late-data corrections, stateful
alerts, changelogs and idempotent sinks, in batch and with Structured
Streaming.  Every operator is a plain ``DataFrame -> DataFrame`` function.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (pandas UDFs, UDTFs, partition maps)
# travel by value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
