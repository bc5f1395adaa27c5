"""NumPy kernels that run within a single Spark task on one size-bounded block of data.

These modules import nothing from the rest of the library and are pickled by value, so executors only need
NumPy and PyArrow installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
