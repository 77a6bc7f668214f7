"""Validate, publish, merge and analyse domain blocklists with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run inside tasks by value, so executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
