"""Spark jobs for market data: bar storage, indicators, forecasting and streaming."""

import sys

from pyspark import cloudpickle

# Pickle by value so the NumPy helpers are serialized with each task and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
