"""Forecast tomorrow's value of a daily series from the words that people use today."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy helpers used in tasks by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
