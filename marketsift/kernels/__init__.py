"""NumPy kernels that run inside Spark tasks on Arrow batches of bounded size."""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
