"""Numerical kernels that run inside Spark tasks, on inputs that Spark has already split to a bounded size.

They depend only on NumPy and Arrow and are pickled by value with each task, so the package doesn't have to be
installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
