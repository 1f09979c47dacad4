"""Array computations that run inside Spark tasks on one bounded block of rows.

Operators define the blocks and shuffle rows into them. Kernels never process a whole table.
"""

import sys

from pyspark import cloudpickle

# Pickle these functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
