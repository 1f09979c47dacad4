"""Vectorized kernels that process bounded batches of texts inside Spark tasks."""

import sys

from pyspark import cloudpickle

# Pickle these functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
