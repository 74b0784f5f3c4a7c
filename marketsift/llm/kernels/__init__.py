"""NumPy kernels for the text operators. Each processes one batch or shard of bounded size."""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
