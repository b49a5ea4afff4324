"""Batch and streaming failure prediction for a fleet of machines, built on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle Python worker helpers by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
