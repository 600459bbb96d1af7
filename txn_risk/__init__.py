"""Batch and streaming fraud scoring of card payments on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few NumPy helpers used in tasks are serialized with them
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
