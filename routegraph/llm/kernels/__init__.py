"""NumPy kernels that run on batches of texts inside Spark tasks.

These modules are pickled by value, so the library need not be installed on the executors. They may
import each other, but nothing else from the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
