"""NumPy kernels that run inside Spark tasks, each on one partition or group of the data.

These modules are pickled by value, so the library need not be installed on the executors. They must
therefore not import any ``routegraph`` module outside this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
