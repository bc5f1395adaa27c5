"""Kernels that run within a single Spark task on a bounded batch of texts or a bounded tile.

These modules are pickled by value and shipped with the job, so executors need only NumPy, PyArrow and ``regex``.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
