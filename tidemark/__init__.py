"""tidemark: event-time and keyed-stream analytics on Spark.

Turns raw text lines into typed readings, pairs, tokens and words, and
computes word counts, tumbling / sliding / session window summaries with a
shared per-record watermark, late-event routing, keyed running averages, a
three-way split of tokens and reports of how records spread over partitions.
Every operator is a DataFrame -> DataFrame function built on Spark SQL; the
same rules run over tables (batch) and over Structured Streaming sources.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (grouped-map and stateful pandas
# functions) are shipped by value, so executors need no installed copy of
# this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
