"""Bid-ask spread monitoring on PySpark: collect, store, export, audit and analyse order books."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
